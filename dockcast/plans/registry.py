"""Queries on the model registry, and the jobs that update its aliases."""

from pyspark.sql import DataFrame, SparkSession

from dockcast.jobs.training import register_freshest, run_promotion, run_validation
from dockcast.operators.registry import (
    CHAMPION,
    count_feature_usage,
    get_latest_and_best_runs,
    get_latest_versions,
    resolve_aliases,
)
from dockcast.plans.common import (
    REGISTRY_TABLES,
    read_serving_models,
    read_table,
    scratch_warehouse,
    create_warehouse_with_gold_view,
)
from dockcast.plans.shared_sql import (
    ALIASED_CTE,
    CALENDAR_FEATURES_SQL,
    bucket_sql,
    model_predictions_sql,
)

_NEXT_VERSION = """(SELECT (coalesce(max(v.model_version::INT), 0) + 1)::VARCHAR FROM model_versions v
    WHERE v.model_name = decided.model_name)"""
_IS_LATEST_RUN = (
    "row_number() OVER (PARTITION BY model_name ORDER BY start_time DESC, run_id) = 1"
)


def latest_model_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest registered version of each model, by version number."""
    return get_latest_versions(read_table(spark, data_dir, "model_versions"))


LATEST_MODEL_VERSION_SQL = """
SELECT model_name, model_version, run_id, created_at::TIMESTAMP AS created_at,
    count(*) OVER (PARTITION BY model_name) AS n_versions
FROM model_versions QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY model_version::INT DESC) = 1
"""


def latest_and_best_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest run and the run with the lowest test MAE per model and run type."""
    return get_latest_and_best_runs(read_table(spark, data_dir, "model_runs"))


LATEST_AND_BEST_RUN_SQL = """
SELECT model_name, run_type, count(*) AS n_runs, first(run_id ORDER BY start_time DESC, run_id) AS latest_run_id,
    first(test_mae ORDER BY start_time DESC, run_id) AS latest_mae,
    first(run_id ORDER BY test_mae, start_time DESC, run_id) FILTER (test_mae IS NOT NULL) AS best_run_id,
    min(test_mae) AS best_mae
FROM model_runs GROUP BY ALL
"""


def alias_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each alias to its version, run, test MAE and validation tags, flagging dangling references."""
    runs, versions, aliases, tags = (
        read_table(spark, data_dir, name) for name in REGISTRY_TABLES
    )
    return resolve_aliases(aliases, versions, runs, tags)


ALIAS_OVERVIEW_SQL = """
WITH tags AS (
    SELECT model_name, model_version, max(tag_value) FILTER (tag_key = 'metric_mae_passed') AS metric_mae_passed,
        max(tag_value) FILTER (tag_key = 'can_predict') AS can_predict
    FROM version_tags GROUP BY ALL)
SELECT a.model_name, alias_name, a.model_version,
    CASE WHEN v.created_at IS NULL THEN 'no_version' WHEN r.run_id IS NULL THEN 'no_run' ELSE 'ok' END AS link_state,
    run_type, test_mae,
    CASE WHEN v.created_at IS NOT NULL THEN (
        SELECT count(*) FROM model_versions later
        WHERE later.model_name = a.model_name AND later.model_version::INT > try_cast(a.model_version AS INT))
    END AS versions_behind,
    metric_mae_passed, can_predict
FROM model_aliases a LEFT JOIN model_versions v USING (model_name, model_version)
LEFT JOIN tags USING (model_name, model_version) LEFT JOIN model_runs r ON r.run_id = v.run_id
"""


def champion_feature_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tree splits per feature across Champion models, including features that scoring does not support."""
    return count_feature_usage(read_serving_models(spark, data_dir, CHAMPION))


CHAMPION_FEATURE_USAGE_SQL = f"""
WITH {ALIASED_CTE}, forests AS (SELECT model_name, unnest(trees) AS tree FROM champions),
nodes AS (SELECT model_name, unnest(tree).feature AS feature FROM forests)
SELECT feature, count(DISTINCT model_name) AS n_models, count(*) AS n_splits,
    feature IN ('hour', 'minute', 'day_of_week', 'month', 'is_holiday') AS known
FROM nodes WHERE feature IS NOT NULL GROUP BY feature
"""


def promotion_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register each model's latest run as Challenger if it meets the promotion rules, and return the decisions."""
    return run_promotion(
        scratch_warehouse(spark, data_dir, "model_configs", *REGISTRY_TABLES)
    )


PROMOTION_JOB_SQL = f"""
WITH {ALIASED_CTE},
latest AS (SELECT model_name, run_id, test_mae FROM model_runs QUALIFY {_IS_LATEST_RUN}),
decided AS (
    SELECT c.model_name, b.test_mae AS baseline_mae, run_id, l.test_mae,
        CASE WHEN b.model_name IS NULL THEN 'no_baseline' WHEN l.test_mae + b.test_mae IS NULL THEN 'missing_metric'
             WHEN l.test_mae <= b.test_mae THEN 'not_worse' WHEN c.deploy_target LIKE 'dev%' THEN 'dev_override'
             ELSE 'rejected' END AS outcome
    FROM model_configs c LEFT JOIN latest l USING (model_name)
    LEFT JOIN aliased b ON b.model_name = c.model_name AND alias_name = 'Baseline')
SELECT *, CASE WHEN outcome IN ('not_worse', 'dev_override') THEN {_NEXT_VERSION} END AS challenger_version FROM decided
"""


def challenger_validation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each Challenger against its Champion and the full gold table, and return the decisions."""
    warehouse = create_warehouse_with_gold_view(
        spark, data_dir, "model_configs", "public_holidays", *REGISTRY_TABLES
    )
    return run_validation(warehouse)


CHALLENGER_VALIDATION_JOB_SQL = f"""
WITH RECURSIVE {ALIASED_CTE},
challengers AS (SELECT * FROM aliased WHERE alias_name = 'Challenger'),
buckets AS (SELECT DISTINCT {bucket_sql("ts")} AS ts FROM station_readings WHERE ts IS NOT NULL),
cells AS (
    SELECT min(ts) AS ts FROM (SELECT ts, {CALENDAR_FEATURES_SQL} FROM buckets)
    GROUP BY hour, minute, day_of_week, month, is_holiday),
times AS (SELECT model_name, model_version, ts FROM challengers, cells),
{model_predictions_sql("challengers", "times")},
checked AS (
    SELECT c.model_name, c.model_version AS challenger_version, c.test_mae AS challenger_mae,
        k.test_mae AS champion_mae, k.model_name IS NULL OR c.test_mae < k.test_mae AS metric_mae_passed,
        c.base_score IS NOT NULL AND c.trees IS NOT NULL
            AND c.model_name NOT IN (SELECT model_name FROM model_values WHERE prediction IS NULL) AS can_predict,
        c.force_promotion, k.model_version AS former
    FROM challengers c LEFT JOIN champions k ON k.model_name = c.model_name)
SELECT * EXCLUDE (force_promotion, former),
    CASE WHEN metric_mae_passed IS NULL THEN 'missing_metric' WHEN metric_mae_passed AND can_predict THEN 'promoted'
         WHEN lower(force_promotion) = 'true' THEN 'forced' ELSE 'rejected' END AS outcome,
    if(outcome IN ('promoted', 'forced'), challenger_version, former) AS champion_version
FROM checked
"""


def register_daily_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Promote each model's latest finished boosted run to Champion, registering the run if needed."""
    return register_freshest(scratch_warehouse(spark, data_dir, *REGISTRY_TABLES)).drop(
        "test_mae"
    )


REGISTER_DAILY_MODELS_SQL = f"""
WITH latest AS (
    SELECT model_name, run_id FROM model_runs
    WHERE run_type = 'boosted' AND run_status = 'FINISHED' AND test_mae IS NOT NULL QUALIFY {_IS_LATEST_RUN}),
decided AS (
    SELECT model_name, run_id, max(model_version::INT)::VARCHAR AS stored
    FROM latest LEFT JOIN model_versions USING (model_name, run_id) GROUP BY ALL)
SELECT decided.model_name, run_id, coalesce(stored, {_NEXT_VERSION}) AS model_version, stored IS NULL AS is_new,
    a.model_version AS former_champion
FROM decided LEFT JOIN model_aliases a ON a.model_name = decided.model_name AND alias_name = 'Champion'
"""
