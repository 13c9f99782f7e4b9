"""Jobs that publish, grade and predict lead quality."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from funnelworks import rules, settings
from funnelworks.functions.grades import severity_band
from funnelworks.operators import propensity
from funnelworks.operators.filters import filter_quality_extract
from funnelworks.operators.quality import EXTRACT_SCHEMA, compute_pooled_rate
from funnelworks.operators.relational import with_columns
from funnelworks.periods import DAY, Period
from funnelworks.plans.quality import build_current_extract, get_extract_period
from funnelworks.sinks.notices import write_manifest
from funnelworks.sinks.snapshots import SnapshotTable, publish_snapshot
from funnelworks.sources.csv_files import format_for_sheet, read_sheet_csv
from funnelworks.sources.dictionary import read_dictionary
from funnelworks.sources.tables import scan_table
from funnelworks.storage import resolve_output_folder


def missing_price_by_ad(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    today: date = settings.TODAY,
) -> DataFrame:
    """Publish the quality extract: leads with and without a price per day, channel, campaign and ad."""
    output = resolve_output_folder(spark, output_dir, "missing-price")
    return publish_snapshot(
        build_current_extract(spark, data_dir, today), output / "extract"
    )


def quality_dashboard_cards(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    period: Period | None = None,
    source: str | None = None,
    channels: Sequence[str] = rules.LEGACY_CHANNELS,
    today: date = settings.TODAY,
) -> DataFrame:
    """Export the quality extract as spreadsheet CSV and assign each channel a severity band.

    The cards are computed from the exported files, so they match what other consumers see. By default
    they cover the whole extract through today.
    """
    export_table = SnapshotTable(
        resolve_output_folder(spark, output_dir, "quality-cards") / "extract_csv", "csv"
    )
    export_table.publish(
        format_for_sheet(build_current_extract(spark, data_dir, today))
    )
    extract = read_sheet_csv(spark, export_table.current_path(), EXTRACT_SCHEMA)
    filtered = filter_quality_extract(
        extract,
        period or Period(get_extract_period(today).start, today),
        source,
        channels,
    )
    return with_columns(
        compute_pooled_rate(filtered, ["canal"]),
        severity=severity_band("pct_without_price"),
    )


def qualification_propensity(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    score_from: date = settings.PROPENSITY_SCORING_START,
    today: date = settings.TODAY,
) -> DataFrame:
    """Train on historical leads and publish each recent lead's qualification probability.

    The manifest records the log loss of the model and of a zone-only baseline. Both are measured on the
    scored leads, which are held out from training. The most recent days are provisional and are not scored.
    """
    output = resolve_output_folder(spark, output_dir, "propensity")
    scores_table = SnapshotTable(output / "scores")
    leads = scan_table(spark, data_dir, "leads")
    dictionary = read_dictionary(spark, data_dir)
    training_examples = propensity.build_labeled_examples(
        leads, dictionary, Period(end=score_from - DAY)
    )
    model = publish_snapshot(propensity.fit_model(training_examples), output / "model")
    scoring_period = Period.complete_days(
        score_from, today - settings.PROVISIONAL_DAYS * DAY
    )
    scored_leads = propensity.score(
        propensity.build_labeled_examples(leads, dictionary, scoring_period), model
    )
    loss_metrics = {
        "log_loss": propensity.log_loss("probabilidad"),
        "log_loss_base": propensity.log_loss("base"),
    }
    write_manifest(output, scores_table.publish(scored_leads, metrics=loss_metrics))
    return scores_table.read().drop("base")
