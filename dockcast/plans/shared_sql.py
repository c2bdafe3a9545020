"""SQL expressions and CTEs shared across queries. They assume a DuckDB session in UTC."""


def bucket_sql(ts: str) -> str:
    """Return SQL that floors a timestamp to its 10-minute bucket."""
    return f"time_bucket(INTERVAL 10 MINUTES, {ts}::TIMESTAMP)"


def distance_sql(left: str, right: str) -> str:
    """Return SQL for the great-circle distance between two relations' ``lat, lng``, truncated to whole metres."""
    return f"""trunc(6371000 * acos(greatest(-1, least(1,
        sin(radians({left}.lat)) * sin(radians({right}.lat))
        + cos(radians({left}.lat)) * cos(radians({right}.lat)) * cos(radians({left}.lng) - radians({right}.lng))))))::INT"""


def model_predictions_sql(models_table: str, timestamps_table: str) -> str:
    """Return recursive CTEs that score tree ensembles into ``model_values(model_name, model_version, ts, prediction)``.

    ``models_table`` has the schema of ``model_versions``; ``timestamps_table`` has ``model_name, model_version, ts``.
    """
    return f"""
    asked AS (SELECT DISTINCT model_name, model_version, ts, {CALENDAR_FEATURES_SQL} FROM {timestamps_table}),
    stored_trees AS (
        SELECT model_name, model_version, generate_subscripts(trees, 1) AS tree, unnest(trees) AS nodes FROM {models_table}),
    stored_nodes AS (
        SELECT model_name, model_version, tree, generate_subscripts(nodes, 1) AS place, unnest(nodes) AS node
        FROM stored_trees),
    walk AS (
        SELECT asked.*, tree, 1::BIGINT AS place FROM asked JOIN stored_trees USING (model_name, model_version)
        UNION ALL
        SELECT walk.* REPLACE (2 * walk.place + (CASE node.feature
            WHEN 'hour' THEN hour WHEN 'minute' THEN minute WHEN 'day_of_week' THEN day_of_week
            WHEN 'month' THEN month WHEN 'is_holiday' THEN is_holiday END >= node.threshold)::INT AS place)
        FROM walk JOIN stored_nodes USING (model_name, model_version, tree, place) WHERE node.feature IS NOT NULL),
    reached AS (
        SELECT model_name, model_version, ts, count(node.leaf) AS n_leaves, sum(node.leaf) AS total
        FROM walk JOIN stored_nodes USING (model_name, model_version, tree, place)
        WHERE node.feature IS NULL GROUP BY ALL),
    model_values AS (
        SELECT model_name, model_version, ts,
            CASE WHEN coalesce(n_leaves, 0) = len(trees) THEN base_score + coalesce(total, 0) END AS prediction
        FROM asked JOIN {models_table} USING (model_name, model_version)
        LEFT JOIN reached USING (model_name, model_version, ts))"""


IS_HOLIDAY_SQL = (
    "(ts::DATE IN (SELECT holiday_date FROM public_holidays WHERE country = 'HU'))"
)

CALENDAR_FEATURES_SQL = f"""hour(ts)::INT AS hour, minute(ts)::INT AS minute, (isodow(ts) - 1)::INT AS day_of_week,
    month(ts)::INT AS month, {IS_HOLIDAY_SQL}::INT AS is_holiday"""

DISTRICT_SQL = r"try_cast(regexp_extract(left(station_name, 2), '^[\s\pZ]*([+-]?[0-9]+)[\s\pZ]*$', 1) AS INT)"

FILENAME_TIME_SQL = r"""CASE
    WHEN regexp_full_match(filename, '\d{4}-\d\d-\d\dT([01]\d|2[0-3])(-\d\d-|:\d\d:)[0-5]\dZ\.json')
    THEN try_strptime(replace(left(filename, 19), ':', '-'), '%Y-%m-%dT%H-%M-%S') END"""

PREFIX_TIME_SQL = r"""CASE WHEN regexp_matches(filename, '^\d{4}-\d\d-\d\dT([01]\d|2[0-3])-\d\d-[0-5]\d')
    THEN try_strptime(left(filename, 19), '%Y-%m-%dT%H-%M-%S') END"""

LANDED_CTE = """landed AS (
    SELECT file_id AS snapshot_id, *, CASE WHEN readable THEN json_transform(body, '{"countries": [{"cities": [{
        "places": [{"number": "BIGINT", "bikes": "BIGINT", "maintenance": "BOOLEAN", "name": "VARCHAR",
            "lat": "DOUBLE", "lng": "DOUBLE", "spot": "BOOLEAN", "bike": "BOOLEAN",
            "bike_list": [{"number": "VARCHAR"}]}]}]}]}').countries END AS countries
    FROM (SELECT *, CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END AS readable
          FROM landing_files))"""

HOME_PLACES_SQL = """generate_subscripts(countries[1].cities[1].places, 1) AS place_position,
    unnest(countries[1].cities[1].places) AS place"""

SERIES_CTE = f"""series AS (
    SELECT station_id, {bucket_sql("ts")} AS ts, arg_min_null(bikes, reading_id) AS bikes
    FROM station_readings WHERE station_id IS NOT NULL AND ts IS NOT NULL GROUP BY ALL)"""

OBSERVATIONS_CTE = (
    f"{SERIES_CTE}, observations AS (SELECT * FROM series WHERE bikes IS NOT NULL)"
)

FORECASTS_CTE = """forecasts AS (
    SELECT station_id, ts::TIMESTAMP AS ts, bikes AS prediction, model_version,
        prediction_date::TIMESTAMP AS prediction_date
    FROM stored_predictions)"""

PAIRS_CTE = f"""{OBSERVATIONS_CTE}, {FORECASTS_CTE}, pairs AS (
    SELECT *, prediction - bikes AS miss, prediction_date::DATE AS day
    FROM observations JOIN forecasts USING (station_id, ts) WHERE prediction IS NOT NULL)"""

ALIASED_CTE = """aliased AS (
    SELECT c.*, alias_name, model_version, base_score, trees, test_mae
    FROM model_configs c JOIN model_aliases USING (model_name) JOIN model_versions USING (model_name, model_version)
    LEFT JOIN (SELECT run_id, test_mae FROM model_runs) USING (run_id)),
    champions AS (SELECT * FROM aliased WHERE alias_name = 'Champion')"""
