"""Command-line interface with one subcommand per job. Options are derived from the job function's signature."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from typing import get_args, get_origin, get_type_hints

from pyspark.sql.streaming import StreamingQuery

from foreglass.plans.churn import job as churn
from foreglass.plans.digits import job as digits
from foreglass.plans.moderation import corpus
from foreglass.plans.moderation import job as moderation
from foreglass.plans.prices import job as prices
from foreglass.plans.pumps import job as pumps
from foreglass.plans.readmission import job as readmission
from foreglass.plans.revenue import job as revenue
from foreglass.plans.scores import job as scores
from foreglass.runtime import scratch_scope
from foreglass.session import build_session
from foreglass.streaming.alerts import raise_alerts
from foreglass.streaming.customers import track_customers
from foreglass.streaming.episodes import track_episodes
from foreglass.streaming.feed import Feed
from foreglass.streaming.posts import flag_posts, triage_posts
from foreglass.streaming.revenue import track_revenue
from foreglass.streaming.rolling import track_features
from foreglass.streaming.sensor_health import track_sensor_health

JOBS = (
    revenue.build_daily_revenue,
    revenue.update_daily_revenue,
    revenue.forecast_revenue,
    revenue.publish_outlook,
    pumps.audit_log,
    pumps.clean_log,
    pumps.split_log,
    pumps.build_features,
    pumps.label_from_episodes,
    pumps.train_failure_model,
    pumps.evaluate_failure_model,
    pumps.predict_failures,
    readmission.audit_patients,
    readmission.clean_patients,
    readmission.prepare_patients,
    readmission.train_readmission_network,
    readmission.train_from_weights,
    readmission.choose_clinical_threshold,
    readmission.assess_readmissions,
    corpus.merge_exports,
    corpus.sample_posts,
    corpus.export_posts,
    moderation.learn_vocabulary,
    moderation.embed_posts,
    moderation.embed_posts_pretrained,
    moderation.train_post_classifier,
    moderation.search_for_misses,
    moderation.moderate_posts,
    digits.prepare_images,
    digits.score_images,
    digits.train_digit_classifier,
    prices.forecast_prices,
    prices.publish_price_outlook,
    prices.fit_pooled_model,
    prices.forecast_prices_pooled,
    churn.plan_outreach,
    churn.train_churn_model,
    churn.score_customers,
    scores.judge_models,
    track_revenue,
    track_customers,
    track_sensor_health,
    track_episodes,
    track_features,
    raise_alerts,
    flag_posts,
    triage_posts,
)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with a subcommand for each job."""
    parser = argparse.ArgumentParser(
        prog="foreglass", description="Forecasts, risk scores and decisions on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            _to_kebab_case(job.__name__),
            help=description.splitlines()[0],
            description=description,
        )
        _add_options(subparser, job)
    return parser


def _to_kebab_case(name: str) -> str:
    return name.replace("_", "-")


def _add_options(subparser: argparse.ArgumentParser, job: Callable) -> None:
    subparser.set_defaults(job=job)
    type_hints = get_type_hints(job)
    for name, parameter in list(inspect.signature(job).parameters.items())[1:]:
        is_required = parameter.default is parameter.empty
        is_list = get_origin(type_hints[name]) is Sequence
        arg_type = get_args(type_hints[name])[0] if is_list else type_hints[name]
        display_default = (
            " ".join(map(str, parameter.default))
            if is_list and not is_required
            else parameter.default
        )
        subparser.add_argument(
            f"--{_to_kebab_case(name)}",
            type=str if arg_type is Feed else getattr(arg_type, "parse", arg_type),
            nargs="*" if is_list else None,
            required=is_required,
            default=None if is_required else parameter.default,
            help=None if is_required else f"default: {display_default}",
        )
    if Feed in type_hints.values():
        subparser.add_argument(
            "--files-per-batch", type=int, help="default: all waiting files"
        )
        subparser.add_argument(
            "--interval",
            help="such as '1 minute'; default: stop once the waiting files are done",
        )


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job to completion, log its reports and clean up its scratch data."""
    options = vars(build_parser().parse_args(argv))
    job = options.pop("job")
    trigger_options = (
        options.pop("files_per_batch", None),
        options.pop("interval", None),
    )
    feeds = {
        name: Feed(options[name], *trigger_options)
        for name, hint in get_type_hints(job).items()
        if hint is Feed
    }
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("foreglass").setLevel(logging.INFO)
    spark = build_session(f"foreglass {job.__name__}")
    with scratch_scope(spark):
        result = job(spark, **{**options, **feeds})
        if isinstance(result, StreamingQuery):
            result.awaitTermination()
