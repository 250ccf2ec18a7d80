"""Run a batch job from the command line: ``python -m barwright <job> --help``.

A job's positional parameters are its sources and targets; keyword-only parameters become options.
"""

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import date

from barwright.jobs import audits, loading, strategy
from barwright.jobs.full_run import full_run
from barwright.session import build_session
from barwright.sources.csv_files import MultilineCsv
from barwright.sources.exchange import check_quotes, export_prices

JOBS: dict[str, Callable[..., dict[str, int]]] = {
    "ingest": loading.ingest,
    "ingest-files": loading.ingest_files,
    "build-history": loading.build_history,
    "quarantine": loading.quarantine,
    "quality-audit": audits.quality_audit,
    "adjustment-audit": audits.adjustment_audit,
    "cut": audits.cut,
    "snapshot": audits.snapshot,
    "sma": strategy.sma,
    "period-bars": strategy.period_bars,
    "momentum": strategy.momentum,
    "rank-screen": strategy.rank_screen,
    "ranking-replay": strategy.ranking_replay,
    "ranking-review": strategy.ranking_review,
    "regime": strategy.regime,
    "regime-diagnostics": strategy.regime_diagnostics,
    "export": export_prices,
    "check-quotes": check_quotes,
    "full-run": full_run,
}

_SOURCE_PARAMS = {
    "source",
    "sma_source",
    "universe",
    "feed",
    "stored",
    "flat_files",
    "wide_files",
}

_OPTION_TYPES = {
    "start": date.fromisoformat,
    "end": date.fromisoformat,
    "window": int,
    "cluster_gap": int,
    "return_threshold": float,
    "liquidity_threshold": float,
    "breadth_threshold": float,
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "barwright", description="Daily market-price jobs on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in JOBS.items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        _, *parameters = inspect.signature(job).parameters.values()
        for parameter in parameters:
            _add_parameter(subparser, parameter)
        help_text = "quoted values in CSV sources may hold line breaks"
        subparser.add_argument("--multiline-csv", action="store_true", help=help_text)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job and print row counts per target. Validation errors print one line and exit 1."""
    parser = build_parser()
    args = vars(parser.parse_args(argv))
    job_name = args.pop("job")
    if args.pop("multiline_csv"):
        args |= {
            key: MultilineCsv(args[key]) for key in _SOURCE_PARAMS if args.get(key)
        }
    try:
        row_counts = JOBS[job_name](build_session(), **args)
    except (FileExistsError, FileNotFoundError, ValueError) as error:
        parser.exit(1, f"barwright {job_name}: {error}\n")
    for target, row_count in row_counts.items():
        print(f"{row_count}\t{target}")


def _add_parameter(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    flag = f"--{parameter.name.replace('_', '-')}"
    if parameter.kind is not parameter.KEYWORD_ONLY:
        parser.add_argument(parameter.name)
    elif parameter.default is False:
        parser.add_argument(flag, action="store_true")
    elif isinstance(parameter.default, tuple):
        help_text = f"default: {' '.join(parameter.default)}"
        parser.add_argument(flag, nargs="+", default=parameter.default, help=help_text)
    else:
        help_text = None if parameter.default is None else "default: %(default)s"
        option_type = _OPTION_TYPES.get(parameter.name, str)
        parser.add_argument(
            flag, type=option_type, default=parameter.default, help=help_text
        )
