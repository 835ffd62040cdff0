"""Command line: refresh the KPIs, read them as a user, or run any ready-made job."""

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tallygate.plans.catalog import jobs, get_job_description, stores_output
from tallygate.refresh.audit import verify_publication
from tallygate.refresh.certified import CertifiedData
from tallygate.refresh.publication import EXTRACT, Publication
from tallygate.refresh.scheduled import run_drop_refresh, run_refresh
from tallygate.session import build_session, build_local_session
from tallygate.sources.csv_files import write_csv
from tallygate.sources.stored_table import VersionedTable
from tallygate.storage import SharedPath

logger = logging.getLogger("tallygate")


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit code."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logger.setLevel(logging.INFO)
    return arguments.command(arguments)


def _run_refresh(arguments: argparse.Namespace) -> int:
    refresh_fn = run_drop_refresh if arguments.drop else run_refresh
    return refresh_fn(
        _create_session(arguments), arguments.source_dir, arguments.output_dir
    ).exit_code


def _run_export(arguments: argparse.Namespace) -> int:
    kpis_df = _get_current_publication(arguments).kpis_for_user(arguments.email)
    write_csv(kpis_df, SharedPath(kpis_df.sparkSession, arguments.export_dir), EXTRACT)
    return 0


def _ask(arguments: argparse.Namespace) -> int:
    certified_data = CertifiedData(_get_current_publication(arguments), arguments.email)
    export_dir = SharedPath(
        certified_data.publication.folder.spark, arguments.export_dir
    )
    certified_data.export(certified_data.sql(arguments.question), export_dir).show()
    return 0


def _run_verify(arguments: argparse.Namespace) -> int:
    checks = verify_publication(_get_current_publication(arguments)).collect()
    for dataset, metric, expected, actual, passed in checks:
        status = "ok" if passed else "WRONG"
        actual_text = "unreadable" if actual is None else f"{actual:,}"
        print(f"{status:<7}{dataset}: {metric}: {actual_text} (expected {expected:,})")
    return 0 if all(check.passed for check in checks) else 1


def _run(arguments: argparse.Namespace) -> int:
    spark = _create_session(arguments)
    job = jobs()[arguments.job]
    job_dir = SharedPath(spark, arguments.output_dir) / arguments.job
    options = {"output_dir": job_dir.path} if stores_output(job) else {}
    result = VersionedTable(job_dir / "result").replace(
        job(spark, arguments.data_dir, **options)
    )
    result.read().show()
    logger.info("The whole result is stored at %s", result.folder.path)
    return 0


def _run_list(_: argparse.Namespace) -> int:
    for name, job in jobs().items():
        print(f"{name:<35}{get_job_description(job)}")
    return 0


def _get_current_publication(arguments: argparse.Namespace) -> Publication:
    publication = Publication.current(
        SharedPath(_create_session(arguments), arguments.output_dir)
    )
    if publication is None:
        raise SystemExit(f"Nothing has been published to {arguments.output_dir}")
    return publication


def _create_session(arguments: argparse.Namespace) -> SparkSession:
    return build_local_session(arguments.local) if arguments.local else build_session()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallygate", description=__doc__)
    parser.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine"
    )
    commands = parser.add_subparsers(required=True)

    refresh = commands.add_parser(
        "refresh", help="publish KPIs if the sources pass both gates"
    )
    refresh.add_argument(
        "source_dir", help="holds sales_ops.csv, kpi_targets.csv, user_region.csv"
    )
    refresh.add_argument("output_dir", help="where publications are kept")
    refresh.add_argument(
        "--drop",
        action="store_true",
        help="the sources are folders sales/, targets/ and access/; leave out malformed files",
    )
    refresh.set_defaults(command=_run_refresh)

    export = commands.add_parser(
        "export", help="write the published KPIs that a user may see"
    )
    export.add_argument("output_dir", help="where publications are kept")
    export.add_argument("email")
    export.add_argument("export_dir", help="a new folder for the CSV files")
    export.set_defaults(command=_run_export)

    ask = commands.add_parser(
        "ask", help="run SQL on the certified rows that a user may see"
    )
    ask.add_argument("output_dir", help="where publications are kept")
    ask.add_argument("email")
    ask.add_argument("question", help="for example: SELECT * FROM fact_kpi_monthly")
    ask.add_argument(
        "export_dir", help="where the answer is stored with its provenance"
    )
    ask.set_defaults(command=_ask)

    verify = commands.add_parser(
        "verify", help="check the published files against their log"
    )
    verify.add_argument("output_dir", help="where publications are kept")
    verify.set_defaults(command=_run_verify)

    run = commands.add_parser("run", help="run a ready-made job and store its result")
    run.add_argument(
        "job", choices=jobs(), metavar="job", help="see the command 'jobs'"
    )
    run.add_argument("data_dir", help="the folder of raw Parquet tables")
    run.add_argument("output_dir", help="each job writes to a subfolder with its name")
    run.set_defaults(command=_run)

    commands.add_parser("jobs", help="list the ready-made jobs").set_defaults(
        command=_run_list
    )
    return parser
