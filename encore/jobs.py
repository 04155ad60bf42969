"""Runnable jobs: each takes a Spark session and the folder of store tables.

These are the functions a scheduler calls. Each reads the raw Parquet tables
under ``root`` with their declared schemas and returns the job's result as a
lazy DataFrame. Jobs whose purpose is to write something write it under the
session's checkpoint folder unless an output path is given.
"""

from __future__ import annotations

import os
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from encore.plans import behaviour as _behaviour
from encore.plans import encode as _encode
from encore.plans import features as _features
from encore.plans import matrix as _matrix
from encore.plans import pareto_reports as _pareto
from encore.plans import questions as _questions
from encore.plans import reports as _reports
from encore.plans import segments as _segments
from encore.plans import value as _value
from encore.plans.sales import sales_until
from encore.runtime import configure, pin, scratch_path
from encore.sources.store import load_store


def _store(spark: SparkSession, root: str):
    configure(spark)
    return load_store(spark, root)


# -- consumption matrix -------------------------------------------------------


def customer_media_consumption(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Build, verify and write the consumption matrix; returns the written table."""
    store = _store(spark, root)
    path = out or scratch_path(spark, "customer_media_consumption")
    return _matrix.write_customer_media_consumption(store, path)


def customer_matrix_coarse(spark: SparkSession, root: str) -> DataFrame:
    return _matrix.customer_matrix_coarse(_store(spark, root))


# -- Pareto -------------------------------------------------------------------


def pareto_customer(spark: SparkSession, root: str) -> DataFrame:
    return _pareto.pareto_customer(_store(spark, root))


def pareto_country(spark: SparkSession, root: str) -> DataFrame:
    return _pareto.pareto_country(_store(spark, root))


def pareto_genre(spark: SparkSession, root: str) -> DataFrame:
    return _pareto.pareto_genre(_store(spark, root))


def pareto_media_type(spark: SparkSession, root: str) -> DataFrame:
    return _pareto.pareto_media_type(_store(spark, root))


def pareto_top_artists(spark: SparkSession, root: str) -> DataFrame:
    return _pareto.pareto_top_artists(_store(spark, root))


def pareto_top_artists_of_all(spark: SparkSession, root: str) -> DataFrame:
    return _pareto.pareto_top_artists_of_all(_store(spark, root))


def _matrix_for(spark: SparkSession, root: str, matrix: str | None) -> DataFrame:
    """The consumption matrix written at ``matrix``, else one built now and kept for several passes."""
    return spark.read.parquet(matrix) if matrix else pin(_matrix.customer_media_consumption(_store(spark, root)))


def pareto_report(spark: SparkSession, root: str, out: str | None = None, matrix: str | None = None) -> DataFrame:
    """Write the five Pareto tables as one report table; returns the written table.

    ``matrix`` is a written consumption matrix to start from.
    """
    path = out or scratch_path(spark, "pareto_report")
    _pareto.pareto_report(_store(spark, root), _matrix_for(spark, root, matrix)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def cumulative_revenue_by_day(spark: SparkSession, root: str) -> DataFrame:
    return _pareto.cumulative_revenue_by_day(_store(spark, root))


def customer_spend_rank(spark: SparkSession, root: str) -> DataFrame:
    return _pareto.customer_spend_rank(_store(spark, root))


# -- business questions --------------------------------------------------------


def top_employee_by_customers(spark: SparkSession, root: str) -> DataFrame:
    return _questions.top_employee_by_customers(_store(spark, root))


def top_employees_by_customers_with_ties(spark: SparkSession, root: str) -> DataFrame:
    return _questions.top_employees_by_customers_with_ties(_store(spark, root))


def top_customer_by_tracks(spark: SparkSession, root: str) -> DataFrame:
    return _questions.top_customer_by_tracks(_store(spark, root))


def top_manager_by_direct_reports(spark: SparkSession, root: str) -> DataFrame:
    return _questions.top_manager_by_direct_reports(_store(spark, root))


def top_playlists_by_profit(spark: SparkSession, root: str) -> DataFrame:
    return _questions.top_playlists_by_profit(_store(spark, root))


def playlist_revenue(spark: SparkSession, root: str) -> DataFrame:
    return _questions.playlist_revenue(_store(spark, root))


def top_tracks_per_genre(spark: SparkSession, root: str) -> DataFrame:
    return _questions.top_tracks_per_genre(_store(spark, root))


def management_chain(spark: SparkSession, root: str) -> DataFrame:
    return _questions.management_chain(_store(spark, root))


def support_rep_revenue(spark: SparkSession, root: str) -> DataFrame:
    return _questions.support_rep_revenue(_store(spark, root))


def team_revenue_rollup(spark: SparkSession, root: str) -> DataFrame:
    return _questions.team_revenue_rollup(_store(spark, root))


# -- sales reports -------------------------------------------------------------


def monthly_revenue(spark: SparkSession, root: str) -> DataFrame:
    return _reports.monthly_revenue(_store(spark, root))


def genre_revenue_by_month(spark: SparkSession, root: str) -> DataFrame:
    return _reports.genre_revenue_by_month(_store(spark, root))


def media_type_share_by_country(spark: SparkSession, root: str) -> DataFrame:
    return _reports.media_type_share_by_country(_store(spark, root))


def top_genre_per_country(spark: SparkSession, root: str) -> DataFrame:
    return _reports.top_genre_per_country(_store(spark, root))


def artist_revenue(spark: SparkSession, root: str) -> DataFrame:
    return _reports.artist_revenue(_store(spark, root))


def composer_revenue(spark: SparkSession, root: str) -> DataFrame:
    return _reports.composer_revenue(_store(spark, root))


def country_invoice_stats(spark: SparkSession, root: str) -> DataFrame:
    return _reports.country_invoice_stats(_store(spark, root))


def invoice_size_distribution(spark: SparkSession, root: str) -> DataFrame:
    return _reports.invoice_size_distribution(_store(spark, root))


def invoice_total_check(spark: SparkSession, root: str) -> DataFrame:
    return _reports.invoice_total_check(_store(spark, root))


def orphan_invoice_lines(spark: SparkSession, root: str) -> DataFrame:
    return _reports.orphan_invoice_lines(_store(spark, root))


def tracks_never_sold(spark: SparkSession, root: str) -> DataFrame:
    return _reports.tracks_never_sold(_store(spark, root))


def customers_without_purchases(spark: SparkSession, root: str) -> DataFrame:
    return _reports.customers_without_purchases(_store(spark, root))


def duplicate_artist_names(spark: SparkSession, root: str) -> DataFrame:
    return _reports.duplicate_artist_names(_store(spark, root))


def country_spelling_map(spark: SparkSession, root: str) -> DataFrame:
    return _reports.country_spelling_map(_store(spark, root))


def repeated_deliveries(spark: SparkSession, root: str) -> DataFrame:
    return _reports.repeated_deliveries(_store(spark, root))


def promo_discount_by_month(spark: SparkSession, root: str) -> DataFrame:
    return _reports.promo_discount_by_month(_store(spark, root))


def month_end_restatement(spark: SparkSession, root: str) -> DataFrame:
    return _reports.month_end_restatement(_store(spark, root))


# -- customer behaviour --------------------------------------------------------


def purchase_gaps(spark: SparkSession, root: str) -> DataFrame:
    return _behaviour.purchase_gaps(_store(spark, root))


def repeat_buyer_rate_by_country(spark: SparkSession, root: str) -> DataFrame:
    return _behaviour.repeat_buyer_rate_by_country(_store(spark, root))


def rfm_scores(spark: SparkSession, root: str) -> DataFrame:
    return _behaviour.rfm_scores(_store(spark, root))


def cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    return _behaviour.cohort_retention(_store(spark, root))


def genre_pair_copurchase(spark: SparkSession, root: str) -> DataFrame:
    return _behaviour.genre_pair_copurchase(_store(spark, root))


def track_pair_copurchase(spark: SparkSession, root: str) -> DataFrame:
    return _behaviour.track_pair_copurchase(_store(spark, root))


def track_recommendations(spark: SparkSession, root: str) -> DataFrame:
    return _behaviour.track_recommendations(_store(spark, root))


def approx_buyers_per_artist(spark: SparkSession, root: str) -> DataFrame:
    return _behaviour.approx_buyers_per_artist(_store(spark, root))


def approx_playlist_reach(spark: SparkSession, root: str) -> DataFrame:
    return _behaviour.approx_playlist_reach(_store(spark, root))


def approx_monthly_active_customers(spark: SparkSession, root: str) -> DataFrame:
    return _behaviour.approx_monthly_active_customers(_store(spark, root))


def approx_spend_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return _behaviour.approx_spend_quantiles(_store(spark, root))


def approx_invoice_amount_median_by_country(spark: SparkSession, root: str) -> DataFrame:
    return _behaviour.approx_invoice_amount_median_by_country(_store(spark, root))


def store_questions_report(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the four business answers as one report table; returns the written table."""
    path = out or scratch_path(spark, "store_questions_report")
    _questions.store_questions_report(_store(spark, root)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


# -- customer features -------------------------------------------------------


def customer_features(spark: SparkSession, root: str) -> DataFrame:
    return _features.customer_features(_store(spark, root), _matrix_for(spark, root, None))


def customer_summary(spark: SparkSession, root: str) -> DataFrame:
    return _summary(spark, root)


def favorite_genre(spark: SparkSession, root: str) -> DataFrame:
    return _features.favorite_genre(_store(spark, root))


def customer_profile_by_country(spark: SparkSession, root: str) -> DataFrame:
    return _features.customer_profile_by_country(_store(spark, root), _summary(spark, root))


# -- encodings ----------------------------------------------------------------


def _summary(spark: SparkSession, root: str, matrix: str | None = None) -> DataFrame:
    """The customer summary, written once for all passes over it; ``matrix`` is a written consumption matrix to start from."""
    return pin(_features.customer_summary(_store(spark, root), spark.read.parquet(matrix) if matrix else None))


def customer_standardized(spark: SparkSession, root: str) -> DataFrame:
    return _encode.customer_standardized(_summary(spark, root))


def customer_one_hot(spark: SparkSession, root: str) -> DataFrame:
    return _encode.customer_one_hot(_summary(spark, root))


def customer_dummies(spark: SparkSession, root: str) -> DataFrame:
    return _encode.customer_dummies(_summary(spark, root))


def segmentation_feature_names(spark: SparkSession, root: str) -> DataFrame:
    return _encode.segmentation_feature_names(_summary(spark, root))


# -- segmentation --------------------------------------------------------------


def kmeans_sse_k1(spark: SparkSession, root: str) -> DataFrame:
    return _segments.sse_one_cluster(_summary(spark, root))


def kmeans_elbow(spark: SparkSession, root: str) -> DataFrame:
    summary = _summary(spark, root)
    return _segments.kmeans_elbow(pin(_segments.customer_vectors(summary)), summary)


def pca_projection(spark: SparkSession, root: str) -> DataFrame:
    return _segments.pca_projection(_summary(spark, root))


def customer_segmentation(spark: SparkSession, root: str, out: str | None = None, matrix: str | None = None) -> DataFrame:
    """Segment customers; writes elbow table, segments, profile and model.

    ``matrix`` is a written consumption matrix to start from.
    """
    path = out or scratch_path(spark, "customer_segmentation")
    return _segments.customer_segmentation(_summary(spark, root, matrix), out=path)


def segment_migration(spark: SparkSession, root: str, out: str | None = None, before: date = date(2025, 1, 1)) -> DataFrame:
    """Segment of each customer now, and the one where sales until the day ``before`` would have put them.

    Writes the segmentation, the customers' moves and their numbers under ``out``.
    """
    path = out or scratch_path(spark, "segment_migration")
    customer_segmentation(spark, root, os.path.join(path, "customer_segmentation"))
    past = _features.customer_summary(sales_until(_store(spark, root), before), as_of=before)
    moves, counts = _segments.segment_migration(os.path.join(path, "customer_segmentation"), past)
    counts.write.mode("overwrite").parquet(os.path.join(path, "moves"))
    moves.write.mode("overwrite").parquet(os.path.join(path, "customers"))
    return spark.read.parquet(os.path.join(path, "customers"))


def segment_profile(spark: SparkSession, root: str) -> DataFrame:
    summary = _summary(spark, root)
    labels, _, _ = _segments.segment(summary)
    return _segments.segment_profile(summary, labels)


# -- spend model -----------------------------------------------------------------


def _model_data(spark: SparkSession, root: str, segments: str | None = None, matrix: str | None = None):
    """Model rows (summary plus segment, as feature vectors) and their layout.

    ``segments`` is a written segmentation table (``customer_id, cluster``)
    to reuse; without it the seeded segmentation is fitted here. ``matrix`` is
    a written consumption matrix to start from.
    """
    summary = _summary(spark, root, matrix)
    if segments:
        labels = spark.read.parquet(segments)
    else:
        labels, _, _ = _segments.segment(summary)
    return _value.prepare(summary, labels)


def customer_value_model(spark: SparkSession, root: str, out: str | None = None,
                         segments: str | None = None, matrix: str | None = None) -> DataFrame:
    """Fit the spend model on all customers; writes model, predictions, error
    and feature contributions; returns the written predictions."""
    data, layout = _model_data(spark, root, segments, matrix)
    path = out or scratch_path(spark, "customer_value_model")
    preds, _ = _value.customer_value_model(data, layout, out=path)
    return preds


def spend_model_mae(spark: SparkSession, root: str) -> DataFrame:
    data, layout = _model_data(spark, root)
    preds, _ = _value.customer_value_model(data, layout)
    return _value.mean_absolute_error(preds)


def predicted_vs_actual_range(spark: SparkSession, root: str) -> DataFrame:
    data, layout = _model_data(spark, root)
    preds, _ = _value.customer_value_model(data, layout)
    return _value.axis_range(preds)


def shap_importance(spark: SparkSession, root: str) -> DataFrame:
    from encore.plans.explain import shap_importance as _shap

    data, layout = _model_data(spark, root)
    model = _value.fit(data)
    return _shap(model, data, layout)


def customer_spend_drivers(spark: SparkSession, root: str) -> DataFrame:
    """How much every input column raises or lowers each customer's predicted spend against the average."""
    from encore.plans.explain import spend_drivers

    data, layout = _model_data(spark, root)
    preds, model = _value.customer_value_model(data, layout)
    return spend_drivers(model, preds, data, layout)


def spend_model_holdout(spark: SparkSession, root: str) -> DataFrame:
    data, _ = _model_data(spark, root)
    return _value.holdout_errors(data)


# -- loading --------------------------------------------------------------------


def store_load(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Validate and clean the eleven raw tables; writes clean and quarantined
    rows under ``out`` and returns the counts per table."""
    from encore.plans.load import load_tables

    return load_tables(spark, root, out or scratch_path(spark, "store_load"))


# -- incremental loads -------------------------------------------------------------


def incremental_invoice_load(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Upsert invoices by id in batches of arrival time; a rerun resumes."""
    from encore.plans import incremental

    configure(spark)
    return incremental.incremental_invoice_load(spark, root, out or scratch_path(spark, "incremental_invoice_load"))


def incremental_matrix_refresh(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Keep the consumption matrix current as invoices arrive; a rerun resumes."""
    from encore.plans import incremental

    configure(spark)
    return incremental.incremental_matrix_refresh(spark, root, out or scratch_path(spark, "incremental_matrix_refresh"))


def sales_ledger_refresh(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Keep daily sales current from the header and line feeds; a rerun on the same ``out`` takes what is new."""
    from encore.plans import ledger

    configure(spark)
    return ledger.sales_ledger_refresh(spark, root, out or scratch_path(spark, "sales_ledger_refresh"))


# -- nightly batch -------------------------------------------------------------------


def insight_batch_run(spark: SparkSession, root: str, out: str | None = None, run_id: str | None = None,
                      steps: list[str] | None = None) -> DataFrame:
    """Load, matrix, reports, segmentation and spend model in order, or some of
    these ``steps``. Returns ``output, rows`` per output.

    Outputs go to the folder ``run_id`` (today's date unless given) under
    ``out``. A rerun with the same id skips what is finished; another id starts
    anew from the tables as they are then.
    """
    from encore.plans import batch_run

    configure(spark)
    folder = os.path.join(out or scratch_path(spark, "insight_batch_run"), run_id or date.today().isoformat())
    return batch_run.run(spark, root, folder, steps)
