"""Run Barloom's stages, queries and streaming jobs from the command line."""

import argparse
import datetime
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from barloom import queries, schemas
from barloom.errors import BarloomError
from barloom.functions.parsing import ISO_ONLY
from barloom.operators.ingest import DEFAULT_START
from barloom.operators.reports import run_sql
from barloom.plans.daily import DailyUpdate
from barloom.plans.layout import Layout
from barloom.plans.runs import ALL_STAGES, DATA_STAGES, ML_STAGES, PipelineRun
from barloom.session import build_session
from barloom.sources.outputs import write_result
from barloom.sources.tables import read_star
from barloom.streaming.catalogue import STREAM_JOBS
from barloom.streaming.feeds import read_feed

log = logging.getLogger(__name__)

_STAGE_GROUPS = {"all": ALL_STAGES, "data": DATA_STAGES, "ml": ML_STAGES}
_RESULT_HELP = "the result goes to OUT/reports/NAME as CSV instead of being shown"


def available_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions in `barloom.queries`, keyed by name."""
    modules = (
        importlib.import_module(f"{queries.__name__}.{module_info.name}")
        for module_info in pkgutil.iter_modules(queries.__path__)
        if module_info.name != "common"
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _output_result(result_df: DataFrame, args: argparse.Namespace) -> None:
    if args.out:
        write_result(result_df, Layout(args.out).report(args.name))
    else:
        result_df.show(truncate=False)


def _list(_: argparse.Namespace) -> None:
    for name, query in sorted(available_queries().items()):
        print(f"{name:30}{inspect.getdoc(query).splitlines()[0]}")


def _query(args: argparse.Namespace) -> None:
    query = available_queries()[args.name]
    accepts_out_dir = "out_dir" in inspect.signature(query).parameters
    options = {"out_dir": args.out} if accepts_out_dir else {}
    _output_result(query(build_session(args.master), args.data, **options), args)


def _sql(args: argparse.Namespace) -> None:
    _output_result(
        run_sql(read_star(build_session(args.master), args.data), args.text), args
    )


def _run(args: argparse.Namespace) -> None:
    run = PipelineRun(
        build_session(args.master),
        args.data,
        Layout(args.out),
        tickers=args.tickers,
        start=args.start,
        end=args.end,
        strict=args.strict,
        date_formats=args.date_format or ISO_ONLY,
        skip_charts=args.skip_charts,
        raw_from_input=args.raw_from_input,
        star_from_input=args.star_from_input,
    )
    stages = [
        stage for name in args.stages for stage in _STAGE_GROUPS.get(name, [name])
    ]
    run.execute(stages, skip_ingest=args.skip_ingest, resume=args.resume)


def _update(args: argparse.Namespace) -> None:
    DailyUpdate(build_session(args.master), args.data, Layout(args.out)).execute(
        args.resume
    )


def _stream(args: argparse.Namespace) -> None:
    spark = build_session(args.master)
    job = STREAM_JOBS[args.job](spark, args.data, args.out)
    feed_df = read_feed(spark, args.feed, schemas.TABLES[job.feed_table])
    job.start(feed_df, args.every).awaitTermination()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="barloom", description=__doc__)
    parser.add_argument("--master", help="Spark master, such as local[8]")
    commands = parser.add_subparsers(required=True, metavar="command")
    commands.add_parser("list", help="list the ready-made queries").set_defaults(
        action=_list
    )

    def add_command(
        name: str, action: Callable, help_text: str
    ) -> Callable[..., argparse.Action]:
        subparser = commands.add_parser(name, help=help_text)
        subparser.set_defaults(action=action)
        subparser.add_argument(
            "--data", required=True, help="folder with the input tables"
        )
        return subparser.add_argument

    add_arg = add_command(
        "run", _run, "run stages in order, stopping at the first failure"
    )
    add_arg("stages", nargs="+", choices=[*_STAGE_GROUPS, *ALL_STAGES])
    add_arg("--out", required=True, help="folder for the outputs")
    add_arg(
        "--skip-ingest",
        action="store_true",
        help="use the bars that have already landed",
    )
    add_arg(
        "--resume", action="store_true", help="skip the stages that finished earlier"
    )
    add_arg("--tickers", nargs="+", help="tickers to ingest in place of the watchlist")
    add_arg(
        "--start",
        type=datetime.date.fromisoformat,
        default=DEFAULT_START,
        help="first date",
    )
    add_arg("--end", type=datetime.date.fromisoformat, help="first date not to ingest")
    add_arg(
        "--strict",
        action="store_true",
        help="fail on an empty ticker or a refused file",
    )
    add_arg(
        "--date-format",
        action="append",
        help="such as MM/DD/YYYY; repeat to accept several",
    )
    add_arg("--skip-charts", nargs="+", default=(), help="chart tables to leave out")
    add_arg(
        "--raw-from-input",
        action="store_true",
        help="clean the raw_bars table of --data",
    )
    add_arg(
        "--star-from-input", action="store_true", help="use the star schema of --data"
    )

    add_arg = add_command(
        "update", _update, "merge the update feed, refresh features and forecast"
    )
    add_arg(
        "--out",
        required=True,
        help="folder for the tables and the model, the same every day",
    )
    add_arg(
        "--resume",
        action="store_true",
        help="skip the stages that a stopped update finished",
    )

    add_arg = add_command("query", _query, "run a ready-made query")
    add_arg(
        "name",
        choices=sorted(available_queries()),
        metavar="name",
        help="see the list command",
    )
    add_arg("--out", help=f"folder for all that the query stores; {_RESULT_HELP}")

    add_arg = add_command(
        "sql", _sql, "run Spark SQL on the views stocks and daily_prices"
    )
    add_arg("text")
    add_arg("--name", default="result", help="name of the exported report")
    add_arg("--out", help=_RESULT_HELP)

    add_arg = add_command("stream", _stream, "keep a table current from a feed")
    add_arg("job", choices=list(STREAM_JOBS))
    add_arg("--feed", required=True, help="folder in which Parquet files arrive")
    add_arg("--out", required=True, help="folder for the job's tables and checkpoint")
    add_arg(
        "--every", help="interval such as '1 minute'; without it, stop when caught up"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("barloom").setLevel(logging.INFO)
    try:
        args.action(args)
    except BarloomError as error:
        log.error("%s", error)
        return 1
    return 0
