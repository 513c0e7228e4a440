"""Run one job from the command line.

The exit status is 1 if a table failed or would fail, or a copy differs or would be unsafe.
"""

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from evenkeel.catalog.snapshot import Catalog
from evenkeel.history.events import run_throughput
from evenkeel.history.ledger import ledger_attempts, ledger_events
from evenkeel.plans import compare, copy, dry_run, evolve, preview, report, sync, verify
from evenkeel.plans.runner import RunOptions, RunResult
from evenkeel.session import build_session
from evenkeel.sources.base import Source, Store
from evenkeel.sources.jdbc import JdbcSettings
from evenkeel.sources.locations import LOCATION_FORMS, open_location
from evenkeel.sources.parquet_store import ParquetStore
from evenkeel.sources.text import FORMATS
from evenkeel.spec import TableSpec
from evenkeel.threads import DEFAULT_PARALLELISM

# Reports are written whole; the console shows this many of their rows.
_MAX_DISPLAY_ROWS = 100

Arguments = argparse.Namespace


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    parser = _build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("evenkeel").setLevel(logging.INFO)
    spark = spark or build_session(f"evenkeel {args.command}")
    for side in args.sides:
        setattr(args, side, _open(spark, args, side))
    if args.writes and not isinstance(args.target, Store):
        parser.error("this job needs a target that starts with store: or jdbc:")
    return 0 if args.job(args) else 1


def _full(args: Arguments) -> bool:
    """Replace every table in the target by a fresh copy."""
    keep = not args.drop_generated
    options = RunOptions(args.parallelism)
    return _outcome(
        copy.full_copy(args.source, args.target, keep_generated=keep, options=options)
    )


def _sync(args: Arguments) -> bool:
    """Append to every table the rows that it lacks, found by content."""
    options = RunOptions(args.parallelism)
    return _outcome(sync.incremental_sync(args.source, args.target, options=options))


def _tables(args: Arguments) -> bool:
    """Recreate chosen tables or copy their new keys, stopping at the first failure."""
    keep = not args.drop_generated
    run = copy.copy_tables(
        args.source, args.target, args.table, args.mode, keep_generated=keep
    )
    return _outcome(run)


def _evolve(args: Arguments) -> bool:
    """Widen chosen tables to the source's columns and load their missing keys."""
    if not isinstance(args.target, ParquetStore):
        raise SystemExit("this job needs a target that starts with store:")
    for table in args.table:
        _show(evolve.evolve_and_load(args.source, args.target, table))
    return True


def _verify(args: Arguments) -> bool:
    """Check a target against its source, row by row."""
    if not args.identical:
        verification = verify.verify_target(args.source, args.target, args.output)
        _show(verification.tables)
        return verification.ok
    tables = verify.verify_copy(args.source, args.target, args.output)
    _show(tables)
    return tables.where(col("differing_rows") > 0).isEmpty()


def _compare(args: Arguments) -> bool:
    """Report differences in tables, columns, constraints, enums and row counts."""
    counts = not args.skip_counts
    catalog = Catalog.of_stores(args.source, args.target, count_rows=counts).write(
        args.output
    )
    comparison = compare.compare_catalogs(catalog, args.output, compare_counts=counts)
    _show(comparison.findings)
    return not comparison.has_differences


def _preview(args: Arguments) -> bool:
    """Report what a job would change, without changing it."""
    if args.of != "full":
        rehearse = (
            dry_run.dry_run_sync if args.of == "sync" else dry_run.dry_run_key_delta
        )
        rehearsal = rehearse(
            args.source, args.target, args.output, args.table and [args.table]
        )
        _show(rehearsal.tables)
        _show(rehearsal.totals)
        return rehearsal.ok
    catalog = Catalog.of_stores(args.source, args.target)
    _show(preview.preview_full_copy(catalog, f"{args.output}/tables", args.table))
    risk = preview.assess_risk(catalog, f"{args.output}/risk")
    _show(risk.databases)
    return risk.all_safe


def _report(args: Arguments) -> bool:
    """Export a target's ledger as history, summary and per-table reports."""
    _show(
        report.export_reports(ledger_attempts(args.target), args.output, args.format)[
            "summary"
        ]
    )
    return True


def _runs(args: Arguments) -> bool:
    """Show the progress and speed of a target's latest runs, including those under way."""
    _show(run_throughput(ledger_events(args.target)).orderBy(desc("run_id")))
    return True


def _build_parser() -> argparse.ArgumentParser:
    layout = {
        "epilog": f"A source or target is one of:\n{LOCATION_FORMS}",
        "formatter_class": argparse.RawDescriptionHelpFormatter,
    }
    parser = argparse.ArgumentParser("evenkeel", description=__doc__, **layout)
    commands = parser.add_subparsers(dest="command", required=True)

    def command(
        job: Callable[[Arguments], bool],
        sides: Sequence[str] = ("source", "target"),
        writes: bool = False,
    ) -> argparse.ArgumentParser:
        name = job.__name__.lstrip("_")
        sub = commands.add_parser(
            name, help=job.__doc__, description=job.__doc__, **layout
        )
        sub.set_defaults(
            job=job, sides=sides, writes=writes, batch_size=JdbcSettings.batch_size
        )
        for side in sides:
            sub.add_argument(side)
            sub.add_argument(
                f"--{side}-specs", type=_json_file, help="JSON file of table specs"
            )
            sub.add_argument(
                f"--{side}-login", type=_json_file, help="JSON file of JDBC settings"
            )
        return sub

    full, by_content, chosen = (
        command(job, writes=True) for job in (_full, _sync, _tables)
    )
    verifying, comparing, previewing = map(command, (_verify, _compare, _preview))
    reporting = command(_report, ["target"])
    command(_runs, ["target"])
    command(_evolve, writes=True).add_argument(
        "--table", action="append", required=True
    )

    for sub in (full, by_content, chosen):
        sub.add_argument("--batch-size", type=int, help="rows per database insert")
    for sub in (full, by_content):
        sub.add_argument("--parallelism", type=int, default=DEFAULT_PARALLELISM)
    for sub in (full, chosen):
        sub.add_argument("--drop-generated", action="store_true")
    for sub in (verifying, comparing, previewing, reporting):
        sub.add_argument(
            "--output", required=True, help="a folder that does not exist yet"
        )
    chosen.add_argument("--table", action="append", required=True)
    chosen.add_argument("--mode", choices=copy.MODES, default="delta")
    verifying.add_argument(
        "--identical", action="store_true", help="compare as stored, ids too"
    )
    comparing.add_argument("--skip-counts", action="store_true")
    previewing.add_argument("--of", choices=("full", "sync", "delta"), default="full")
    previewing.add_argument("--table")
    reporting.add_argument("--format", choices=FORMATS, default="json")
    return parser


def _open(spark: SparkSession, args: Arguments, side: str) -> Source:
    declared = getattr(args, f"{side}_specs") or {}
    return open_location(
        spark,
        getattr(args, side),
        specs={table: TableSpec.from_dict(spec) for table, spec in declared.items()},
        properties=getattr(args, f"{side}_login"),
        batch_size=args.batch_size,
    )


def _json_file(path: str) -> Any:
    return json.loads(Path(path).read_text(encoding="utf-8"))


def _outcome(run: RunResult) -> bool:
    _show(run.report().drop("step_no", "run_ok"))
    return run.ok


def _show(rows: DataFrame) -> None:
    rows.show(_MAX_DISPLAY_ROWS, truncate=False)
