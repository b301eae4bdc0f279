"""Command-line interface to list jobs, or run one and display or save its result."""

import argparse
import inspect
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime, timedelta
from typing import Any

from tallyweir.jobs import JOBS
from tallyweir.session import build_session


def minutes(text: str) -> timedelta:
    """Parse a duration given in minutes."""
    return timedelta(minutes=float(text))


# Maps a job parameter's type annotation to the argparse settings for its CLI option.
_ARGPARSE_KWARGS_BY_TYPE: dict[Any, dict[str, Any]] = {
    int: {"type": int, "metavar": "N"},
    float: {"type": float, "metavar": "X"},
    str | None: {"metavar": "PATH"},
    date: {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"},
    datetime: {"type": datetime.fromisoformat, "metavar": "TIME"},
    timedelta: {"type": minutes, "metavar": "MINUTES"},
    Sequence[int]: {"type": int, "nargs": "+", "metavar": "N"},
}


def _add_job_subcommand(subparsers: Any, name: str, job: Callable) -> None:
    description = inspect.getdoc(job)
    subparser = subparsers.add_parser(
        name,
        help=description.splitlines()[0].replace("%", "%%"),
        description=description,
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    subparser.add_argument(
        "data_dir", help="folder with one NAME.parquet per input table"
    )
    subparser.add_argument(
        "--output", metavar="PATH", help="new folder for the whole result"
    )
    subparser.add_argument(
        "--format", default="parquet", choices=["parquet", "orc", "json", "csv"]
    )
    for parameter in inspect.signature(job).parameters.values():
        if parameter.kind is parameter.KEYWORD_ONLY:
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                default=parameter.default,
                help="default: %(default)s",
                **_ARGPARSE_KWARGS_BY_TYPE[parameter.annotation],
            )


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] = JOBS
) -> None:
    """Run the job named in `argv`. Without `--output`, show the first rows of its result."""
    parser = argparse.ArgumentParser(
        prog="tallyweir", description="Run one analytics job."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in jobs.items():
        _add_job_subcommand(subparsers, name, job)

    options = vars(parser.parse_args(argv))
    name, output, file_format = (
        options.pop(key) for key in ("job", "output", "format")
    )
    result = jobs[name](build_session(), **options)
    if output is None:
        result.show()
    else:
        # By default, text formats truncate timestamps to milliseconds and CSV trims strings.
        result.write.save(
            output,
            format=file_format,
            header=True,
            timestampNTZFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
        )


if __name__ == "__main__":
    main()
