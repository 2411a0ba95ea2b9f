"""The command line: one job per call, on a folder of raw tables and a folder of saved outputs."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from waymark.jobs import (
    deliveries,
    exploration,
    phases,
    preparation,
    recommender,
    scoring,
    training,
    unpacking,
    validation,
)
from waymark.models.backtest import backtest_rating_model
from waymark.session import build_session
from waymark.sources.folders import Folder
from waymark.sources.inbox import read_inbox, scan_dataset_files
from waymark.sources.master import load_master
from waymark.sources.tables import Tables, read_table, read_tables, stream_table
from waymark.sources.versions import ArtifactError
from waymark.sources.workbooks import parse_workbooks, validate_workbooks
from waymark.streaming import inbox, requests, visits
from waymark.streaming.sinks import Stream


@dataclass(frozen=True)
class JobArgs:
    """Paths and options passed to a job."""

    workspace: Folder
    input_dir: str | None
    inbox_dir: str | None
    interval: str | None

    @property
    def data_dir(self) -> str:
        """The raw table directory. Exits if ``--input`` was not provided."""
        if self.input_dir is None:
            raise SystemExit("This job needs --input.")
        return self.input_dir

    @property
    def tree(self) -> Folder:
        """The root of extracted deliveries: ``--inbox``, or ``unpacked`` in the workspace."""
        if self.inbox_dir is None:
            return self.workspace / "unpacked"
        return Folder(self.workspace.spark, self.inbox_dir)

    def table(self, name: str) -> DataFrame:
        """Read a raw table."""
        return read_table(self.workspace.spark, self.data_dir, name)

    def stream(self, name: str) -> DataFrame:
        """Read a raw table as a streaming DataFrame."""
        return stream_table(self.workspace.spark, self.data_dir, name)

    def tables(self) -> Tables:
        """Read the nine source tables of the master table."""
        return read_tables(self.workspace.spark, self.data_dir)

    def streamed_tables(self) -> Tables:
        """Read the source tables, with visits as a streaming DataFrame."""
        return replace(self.tables(), visits=self.stream("visits"))

    def inbox(self) -> DataFrame:
        """Read the files under ``--inbox``, defaulting to the ``workbook_files`` table."""
        if self.inbox_dir is None:
            return self.table("workbook_files")
        return read_inbox(self.workspace.spark, self.inbox_dir)

    def ingest(self) -> Stream:
        """Start streaming ingestion of visits from ``--inbox`` or ``workbook_files``."""
        if self.inbox_dir is None:
            files_df = self.stream("workbook_files")
            return inbox.stream_workbook_ingest(files_df, self.workspace, self.interval)
        return inbox.watch_inbox(self.inbox_dir, self.workspace, self.interval)

    def upsert(self, name: str) -> DataFrame:
        """Upsert delivered rows into the stored copy of a raw table."""
        return deliveries.upsert_deliveries(
            name, self.table(name), self.inbox(), self.workspace
        )


JOBS: dict[str, Callable[[JobArgs], DataFrame]] = {
    "run-all": lambda args: phases.run_all_phases(args.data_dir, args.workspace),
    "prepare": lambda args: preparation.prepare_master(
        args.tables(), args.workspace
    ).rows,
    "explore": lambda args: exploration.exploration_report(args.workspace),
    "dashboard": lambda args: exploration.dashboard_snapshot(args.workspace),
    "train-ratings": lambda args: training.train_rating_models(args.workspace),
    "train-modes": lambda args: training.train_visit_mode_models(args.workspace),
    "backtest-ratings": lambda args: backtest_rating_model(
        load_master(args.workspace).rows
    ),
    "validate-requests": lambda args: validation.validate_requests(
        args.table("trip_requests"),
        args.table("recommendation_requests"),
        args.workspace,
    ),
    "predict-ratings": lambda args: scoring.score_ratings(
        args.table("trip_requests"), args.workspace
    ),
    "predict-modes": lambda args: scoring.score_visit_modes(
        args.table("trip_requests"), args.workspace
    ),
    "build-recommender": lambda args: recommender.build_recommender(args.workspace),
    "recommend": lambda args: recommender.serve_recommendations(
        args.table("recommendation_requests"), args.workspace
    ),
    "validate-inbox": lambda args: validate_workbooks(
        parse_workbooks(scan_dataset_files(args.inbox()))
    ),
    "unpack-inbox": lambda args: unpacking.unpack_inbox(
        args.table("workbook_files"), args.tree, args.workspace
    ),
    "find-datasets": lambda args: unpacking.find_dataset_folders(
        args.tree, args.workspace
    ),
    "prepare-from-inbox": lambda args: (
        deliveries.prepare_master_from_workbooks(args.inbox(), args.workspace).rows
    ),
    "upsert-visits": lambda args: args.upsert("visits"),
    "upsert-users": lambda args: args.upsert("users"),
    "upsert-attractions": lambda args: args.upsert("attractions"),
    "refresh": lambda args: deliveries.refresh_master(
        args.tables(), args.inbox(), args.workspace
    ).rows,
    "stream-clean": lambda args: visits.stream_clean_visits(
        args.streamed_tables(), args.workspace, args.interval
    ).drain(),
    "stream-stats": lambda args: visits.stream_entity_stats(
        args.stream("visits"), args.table("visit_modes"), args.workspace, args.interval
    ).drain(),
    "stream-dashboard": lambda args: visits.stream_dashboard(
        args.streamed_tables(), args.workspace, args.interval
    ).drain(),
    "stream-inbox": lambda args: args.ingest().drain(),
    "stream-ratings": lambda args: requests.stream_predict_ratings(
        args.stream("trip_requests"), args.workspace, args.interval
    ).drain(),
    "stream-recommendations": lambda args: requests.stream_serve_recommendations(
        args.stream("recommendation_requests"), args.workspace, args.interval
    ).drain(),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="waymark", description=__doc__)
    parser.add_argument("job", choices=JOBS, metavar="JOB", help=", ".join(JOBS))
    parser.add_argument("--output", required=True, help="folder of saved outputs")
    parser.add_argument("--input", help="folder of raw Parquet tables")
    parser.add_argument("--inbox", help="folder of delivered workbooks and archives")
    parser.add_argument(
        "--interval", help="keep a stream watching, for example '1 minute'"
    )
    parser.add_argument(
        "--save",
        action="store_true",
        help="write the result to results/JOB in the output folder",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job and show the first rows of its result."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("waymark").setLevel(logging.INFO)
    workspace = Folder(build_session(), options.output)
    try:
        result = JOBS[options.job](
            JobArgs(workspace, options.input, options.inbox, options.interval)
        )
    except ArtifactError as error:
        raise SystemExit(str(error)) from error
    if options.save:
        result = (workspace / "results").write(options.job, result)
    result.show()
