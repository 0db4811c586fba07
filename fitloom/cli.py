"""Command-line interface: ``python -m fitloom AREA JOB --option value``.

Options are generated from each job's function signature, so the two stay in sync.
"""

import argparse
import dataclasses
import inspect
import json
from collections.abc import Callable, Sequence
from typing import Any, get_args, get_origin

from fitloom.jobs import (
    deliveries,
    embeddings,
    house_boosting,
    house_features,
    house_linear,
    house_neighbours,
    income,
    review_boosting,
    review_features,
    review_perceptron,
)
from fitloom.jobs.results import JobResult
from fitloom.session import start_session
from fitloom.streaming import houses as house_streams
from fitloom.streaming import income as income_streams
from fitloom.streaming import reviews as review_streams
from fitloom.streaming.runtime import StreamJob

_MAX_DISPLAY_ROWS = 100

JOBS: dict[str, dict[str, Callable[..., JobResult | StreamJob]]] = {
    "income": {
        "predict": income.predict,
        "predict-from-files": income.predict_from_files,
        "tune-and-predict": income.tune_and_predict,
        "predict-approximately": income.predict_approximately,
        "sweep": income.sweep,
        "audit": income.audit_groups,
        "ablate": income.ablate_features,
        "tune-threshold": income.tune_vote_threshold,
        "neighbours": income.list_neighbours,
        "encode": income.encode_for_distance,
        "one-hot": income.encode_one_hot,
    },
    "embeddings": {
        "neighbours": embeddings.list_neighbours,
        "classify": embeddings.classify,
    },
    "houses": {
        "census": house_features.census,
        "estimate-census": house_features.estimate_census,
        "describe": house_features.describe_numbers,
        "estimate-quantiles": house_features.estimate_quantiles,
        "unseen": house_features.find_unseen_categories,
        "trim": house_features.trim_outliers,
        "impute": house_features.impute,
        "name-features": house_features.name_features,
        "encode-for-linear": house_features.encode_for_linear,
        "encode-for-trees": house_features.encode_for_trees,
        "validate-categorical": house_linear.validate_categorical,
        "explain-categorical": house_linear.explain_categorical,
        "predict-categorical": house_linear.predict_categorical,
        "explain-typed": house_linear.explain_typed,
        "predict-typed": house_linear.predict_typed,
        "predict-from-files": house_linear.predict_from_files,
        "predict-ridge": house_linear.tune_ridge_and_predict,
        "trace-weights": house_linear.trace_weights,
        "rank-models": house_linear.rank_models,
        "audit": house_linear.audit_groups,
        "save-model": house_linear.save_model,
        "price-delivery": house_linear.price_delivery,
        "predict-trees": house_boosting.predict,
        "trace-trees": house_boosting.trace_errors,
        "export-trees": house_boosting.export_model,
        "price-from-trees": house_boosting.price_from_export,
        "index-sales": house_neighbours.index_sales,
        "find-comparables": house_neighbours.find_comparables,
    },
    "reviews": {
        "export": review_features.export_csv,
        "balance": review_features.balance_classes,
        "count-tokens": review_features.count_tokens,
        "compare-pruning": review_features.compare_pruning,
        "vocabulary": review_features.build_vocabulary,
        "frequent-tokens": review_features.find_frequent_tokens,
        "term-space": review_features.size_term_space,
        "count-vectors": review_features.vectorize_counts,
        "idf": review_features.fit_idf,
        "tfidf": review_features.weigh_terms,
        "signed-totals": review_features.total_signed_tokens,
        "contrast": review_features.contrast_classes,
        "score-by-means": review_features.score_by_class_means,
        "predict-perceptron": review_perceptron.predict,
        "report-errors": review_perceptron.report_errors,
        "trace-epochs": review_perceptron.trace_epochs,
        "tune-min-count": review_perceptron.tune_min_count,
        "save-model": review_perceptron.save_model,
        "continue-training": review_perceptron.continue_training,
        "predict-tfidf-trees": review_boosting.predict_from_tfidf,
        "predict-count-trees": review_boosting.predict_from_counts,
        "trace-log-loss": review_boosting.trace_log_loss,
        "compare-models": review_boosting.compare_models,
    },
    "deliveries": {
        "load-income": deliveries.load_income,
        "load-houses": deliveries.load_houses,
        "infer-house-schema": deliveries.infer_house_schema,
        "find-bad-house-numbers": deliveries.find_bad_house_numbers,
        "load-labelled-reviews": deliveries.load_labelled_reviews,
        "load-unlabelled-reviews": deliveries.load_unlabelled_reviews,
        "check-reviews": deliveries.check_reviews,
    },
    "stream": {
        "score-income": income_streams.score,
        "monitor-income": income_streams.monitor_groups,
        "merge-income": income_streams.merge_deliveries,
        "price-houses": house_streams.price_arrivals,
        "track-scaling": house_streams.track_scaling,
        "refresh-ridge": house_streams.refresh_ridge,
        "label-reviews": review_streams.label_arrivals,
        "track-vocabulary": review_streams.track_vocabulary,
        "learn-online": review_streams.learn_online,
    },
}


def _scalar_type(annotation: Any) -> type:
    type_args = get_args(annotation) or (annotation,)
    return next(
        (numeric_type for numeric_type in (int, float) if numeric_type in type_args),
        str,
    )


def _make_override_parser(settings: Any) -> Callable[[str], tuple[str, Any]]:
    """Build a parser for ``field=value`` overrides of a settings dataclass; ``none`` sets a field to None."""
    field_types = {
        field.name: _scalar_type(field.type) for field in dataclasses.fields(settings)
    }

    def parse_override(text: str) -> tuple[str, Any]:
        name, _, value = text.partition("=")
        if name not in field_types:
            raise argparse.ArgumentTypeError(
                f"{name!r} is none of {', '.join(field_types)}"
            )
        return name, None if value == "none" else field_types[name](value)

    return parse_override


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    flag = "--" + parameter.name.replace("_", "-")
    default = parameter.default
    if dataclasses.is_dataclass(default):
        options = {
            "type": _make_override_parser(default),
            "nargs": "+",
            "metavar": "FIELD=VALUE",
        }
    else:
        is_sequence = get_origin(parameter.annotation) is Sequence
        options = {
            "type": _scalar_type(parameter.annotation),
            "nargs": "+" if is_sequence else None,
        }
    required = default is inspect.Parameter.empty
    help_text = None if required else f"default: {default}"
    parser.add_argument(
        flag, required=required, default=argparse.SUPPRESS, help=help_text, **options
    )


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with a subcommand for each area and job."""
    parser = argparse.ArgumentParser(
        "fitloom", description="Supervised learning on tables and text, as Spark jobs."
    )
    areas = parser.add_subparsers(required=True, metavar="AREA")
    for area, jobs in JOBS.items():
        commands = areas.add_parser(area, help=f"{len(jobs)} jobs").add_subparsers(
            required=True, metavar="JOB"
        )
        for name, job in jobs.items():
            description = inspect.getdoc(job).replace("``", "")
            command = commands.add_parser(
                name, help=description.splitlines()[0], description=description
            )
            for parameter in list(inspect.signature(job).parameters.values())[1:]:
                _add_option(command, parameter)
            command.add_argument(
                "--save-table",
                metavar="PATH",
                help="write the job's table to a new Parquet folder",
            )
            command.set_defaults(job=job)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job, print its report, and save its table or show the first rows."""
    options = vars(build_parser().parse_args(argv))
    job = options.pop("job")
    table_path = options.pop("save_table")
    for name, parameter in inspect.signature(job).parameters.items():
        if name in options and dataclasses.is_dataclass(parameter.default):
            options[name] = dataclasses.replace(
                parameter.default, **dict(options[name])
            )

    result = job(start_session(), **options)
    if isinstance(result, StreamJob):
        result = JobResult(result.finish())
    if table_path:
        result.table.write.parquet(table_path)
    else:
        result.table.show(_MAX_DISPLAY_ROWS, truncate=60)
    print(
        json.dumps(
            {"report": result.report, "files": result.path},
            indent=2,
            ensure_ascii=False,
        )
    )
