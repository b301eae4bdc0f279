"""Jobs that load raw records into stored tables and report on their quality."""
