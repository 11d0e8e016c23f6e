"""Command-line interface. Each job is a subcommand, with its parameters exposed as options."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import date, datetime, timezone
from types import UnionType
from typing import Literal, get_args, get_origin

from ebbwatch.errors import EbbwatchError
from ebbwatch.model.boosting import BoostingSettings
from ebbwatch.model.validation import candidate
from ebbwatch.plans import (
    artifacts,
    features,
    ingestion,
    registry,
    reports,
    scoring,
    streams,
    training,
)
from ebbwatch.session import build_session

JOBS: dict[str, Callable] = {
    "build-registry": registry.build_registry,
    "copy-registry": registry.copy_registry,
    "top-up-registry": registry.top_up_registry,
    "catch-up-registry": registry.catch_up_registry,
    "check-lake": ingestion.check_lake,
    "sample-events": ingestion.write_event_sample,
    "ingest-training": ingestion.snapshot_training_events,
    "ingest-scoring": ingestion.snapshot_scoring_events,
    "build-features": features.build_features,
    "merge-runs": features.merge_runs,
    "update-feature-table": features.update_feature_table,
    "train": training.train_model,
    "tune": training.tune_model,
    "retrain": training.retrain,
    "score": scoring.score_features,
    "explain": scoring.explain_features,
    "score-daily": scoring.score_daily,
    "backfill-scores": scoring.backfill_scores,
    "save-scaler": artifacts.save_scaler,
    "save-vocabulary": artifacts.save_vocabulary,
    "standardise": artifacts.standardise_runs,
    "encode": artifacts.encode_runs,
    "save-user-sketches": artifacts.save_user_sketches,
    "evaluate-models": artifacts.evaluate_models,
    "report-importances": artifacts.report_importances,
    "report": reports.write_report,
    "stream": streams.run_stream,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job and return the exit status."""
    args = vars(build_parser().parse_args(argv))
    job, master, conf = (args.pop(name) for name in ("job", "master", "conf"))
    if "settings" in inspect.signature(job).parameters:
        setting_names = inspect.signature(BoostingSettings).parameters
        args["settings"] = BoostingSettings(
            **{name: args.pop(name) for name in setting_names}
        )

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("ebbwatch").setLevel(logging.INFO)
    try:
        job(build_session(master, dict(conf)), **args)
    except EbbwatchError as error:
        print(f"ebbwatch: {error}", file=sys.stderr)
        return 1
    return 0


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="ebbwatch", description="Churn prediction on Spark."
    )
    parser.add_argument("--master", help="Spark master, if not given by spark-submit")
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        type=_parse_key_value,
        metavar="KEY=VALUE",
        help="for Spark",
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0]
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.set_defaults(job=job)
        _add_options(subparser, job)
    return parser


def _add_options(parser: argparse.ArgumentParser, target: Callable) -> None:
    for name, parameter in inspect.signature(target).parameters.items():
        if parameter.annotation is BoostingSettings:
            _add_options(parser, BoostingSettings)
        elif name != "spark":
            flag = "--" + name.replace("_", "-")
            parser.add_argument(
                flag,
                **_argument_type_kwargs(parameter.annotation),
                **_argument_default_kwargs(parameter),
            )


def _argument_type_kwargs(annotation: type) -> dict:
    """Return the ``add_argument`` kwargs for parsing a value of the given type."""
    if annotation is bool:
        return {"action": "store_true"}
    if annotation is date:
        return {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
    if annotation == Sequence[str]:
        return {"type": _parse_name_list, "metavar": "NAME,NAME,..."}
    if annotation == Sequence[BoostingSettings]:
        return {
            "type": _parse_candidate,
            "nargs": "+",
            "metavar": "DEPTH,RATE,SAMPLING",
        }
    if get_origin(annotation) is Literal:
        return {"choices": get_args(annotation)}
    if isinstance(annotation, UnionType):
        return _argument_type_kwargs(get_args(annotation)[0])
    return {"type": annotation}


def _argument_default_kwargs(parameter: inspect.Parameter) -> dict:
    if parameter.name == "run_date":
        return {
            "default": datetime.now(timezone.utc).date(),
            "help": "default: today, in UTC",
        }
    if parameter.default is parameter.empty:
        return {"required": True}
    show_default = type(parameter.default) in (str, int, float)
    return {
        "default": parameter.default,
        "help": "default: %(default)s" if show_default else None,
    }


def _parse_key_value(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def _parse_name_list(text: str) -> list[str]:
    return [name.strip() for name in text.split(",")]


def _parse_candidate(text: str) -> BoostingSettings:
    depth, learning_rate, sampling_rate = text.split(",")
    return candidate(int(depth), float(learning_rate), float(sampling_rate))
