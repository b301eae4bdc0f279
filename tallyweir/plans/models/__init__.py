"""Jobs that train machine learning models on user activity."""
