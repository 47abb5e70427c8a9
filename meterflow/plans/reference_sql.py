"""Reference SQL (DuckDB dialect) stating what several jobs return.

These statements are an independent, single-machine statement of the job
semantics, used by the tests to check the Spark jobs on small tables.  Each
runs over views named like the input tables (``meter_readings``, ``meters``,
``plants``, ``reading_resends``).
"""

from __future__ import annotations

from meterflow.schema import DAY_NAMES, FILLED, MEASURES

_LAYOUT = "[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}"


def _nan_null(c: str) -> str:
    return f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}"


# Parsed readings: record_datetime added, NaN turned to NULL in the measures.
PARSED_READINGS_CTE = f"""
parsed AS (
  SELECT * REPLACE ({", ".join(_nan_null(m) for m in MEASURES)}),
         CASE WHEN regexp_full_match(date, '{_LAYOUT}')
              THEN try_cast(replace(date, 'T', ' ') AS TIMESTAMP) END AS record_datetime
  FROM meter_readings
),
kept AS (
  SELECT * FROM parsed
  WHERE record_datetime IS NOT NULL AND NOT coalesce(usage_kwh < 0, false)
)"""

_MEDIANS = ", ".join(f"median({c}::DOUBLE) AS {c}" for c in FILLED)
_FILLED = ", ".join(f"coalesce(k.{c}::DOUBLE, m.{c}) AS {c}" for c in FILLED)
_CAPS = ", ".join(f"quantile_cont({c}, 0.99) AS {c}" for c in FILLED)
_CAPPED = ", ".join(f"CASE WHEN f.{c} > c.{c} THEN c.{c} ELSE f.{c} END AS {c}" for c in FILLED)

# Cleaned readings: exact medians fill nulls, exact 0.99 quantiles cap values.
CLEANED_READINGS_CTE = (
    PARSED_READINGS_CTE
    + f""",
medians AS (SELECT {_MEDIANS} FROM kept),
filled AS (SELECT k.* REPLACE ({_FILLED}) FROM kept k CROSS JOIN medians m),
caps AS (SELECT {_CAPS} FROM filled),
capped AS (SELECT f.* REPLACE ({_CAPPED}) FROM filled f CROSS JOIN caps c),
cleaned AS (
  SELECT meter_id, plant_code, date, day_of_week, week_status, nsm, load_type,
         {", ".join(MEASURES)}, ingested_at, record_datetime,
         hour(record_datetime) AS hour_of_day,
         CASE WHEN hour(record_datetime) BETWEEN 6 AND 13 THEN 'Morning'
              WHEN hour(record_datetime) BETWEEN 14 AND 21 THEN 'Afternoon'
              ELSE 'Night' END AS shift
  FROM capped
)"""
)

_MEDIANS_BY = ", ".join(f"median({c}::DOUBLE) AS {c}" for c in FILLED)
_CAPS_BY = ", ".join(f"quantile_cont({c}, 0.99) AS {c}" for c in FILLED)

# Cleaned readings with medians and caps fitted per meter.
CLEANED_BY_METER_CTE = (
    PARSED_READINGS_CTE
    + f""",
medians AS (SELECT meter_id, {_MEDIANS_BY} FROM kept GROUP BY meter_id),
filled AS (SELECT k.* REPLACE ({_FILLED}) FROM kept k JOIN medians m ON k.meter_id = m.meter_id),
caps AS (SELECT meter_id, {_CAPS_BY} FROM filled GROUP BY meter_id),
capped AS (SELECT f.* REPLACE ({_CAPPED}) FROM filled f JOIN caps c ON f.meter_id = c.meter_id),
cleaned AS (
  SELECT meter_id, plant_code, date, day_of_week, week_status, nsm, load_type,
         {", ".join(MEASURES)}, ingested_at, record_datetime,
         hour(record_datetime) AS hour_of_day,
         CASE WHEN hour(record_datetime) BETWEEN 6 AND 13 THEN 'Morning'
              WHEN hour(record_datetime) BETWEEN 14 AND 21 THEN 'Afternoon'
              ELSE 'Night' END AS shift
  FROM capped
)"""
)

# Warehouse rows: names and decimal types of the cleaned_energy table.
WAREHOUSE_CTE = (
    CLEANED_READINGS_CTE
    + """,
wh AS (
  SELECT meter_id, record_datetime, day_of_week, week_status,
         round(nsm)::INTEGER AS nsm, load_type,
         round(usage_kwh, 4)::DECIMAL(10,4) AS usage_kwh,
         round(lagging_current_reactive_power_kvarh, 4)::DECIMAL(10,4) AS lagging_reactive_power_kvarh,
         round(leading_current_reactive_power_kvarh, 4)::DECIMAL(10,4) AS leading_reactive_power_kvarh,
         round(co2_tco2, 6)::DECIMAL(10,6) AS co2_tco2,
         round(lagging_current_power_factor, 3)::DECIMAL(6,3) AS lagging_power_factor,
         round(leading_current_power_factor, 3)::DECIMAL(6,3) AS leading_power_factor,
         hour_of_day, shift,
         row_number() OVER (ORDER BY record_datetime, meter_id, ingested_at, usage_kwh NULLS FIRST, date) AS id
  FROM cleaned
)"""
)


def _with(cte: str, body: str) -> str:
    return f"WITH {cte}\n{body}"


def _mean_half_even(c: str, scale: int) -> str:
    return f"round_even(sum({c}::DECIMAL(38,10))::DOUBLE / count({c}), {scale})"


CLEAN_READINGS_SQL = _with(CLEANED_READINGS_CTE, "SELECT * FROM cleaned")

CLEAN_READINGS_BY_METER_SQL = _with(CLEANED_BY_METER_CTE, "SELECT * FROM cleaned")

KPI_BY_LOAD_TYPE_PER_METER_SQL = _with(
    CLEANED_BY_METER_CTE,
    f"""SELECT meter_id, load_type, {_mean_half_even("usage_kwh", 2)} AS mean,
       round_even(coalesce(sum(usage_kwh::DECIMAL(38,10)), 0)::DOUBLE, 2) AS sum,
       count(usage_kwh)::BIGINT AS count
FROM cleaned WHERE load_type IS NOT NULL GROUP BY meter_id, load_type""",
)

DATA_QUALITY_REPORT_SQL = _with(
    PARSED_READINGS_CTE,
    f"""SELECT count(*)::BIGINT AS original_rows,
       count_if(record_datetime IS NULL)::BIGINT AS bad_timestamp_rows,
       count_if(record_datetime IS NOT NULL AND coalesce(usage_kwh < 0, false))::BIGINT AS glitch_rows,
       (SELECT ({" + ".join(f"count_if({c} IS NULL)" for c in FILLED)}) FROM kept)::BIGINT AS missing_before,
       (SELECT ({" + ".join(f"CASE WHEN count({c}) = 0 THEN count(*) ELSE 0 END" for c in FILLED)}) FROM kept)::BIGINT
           AS missing_after,
       (SELECT count(*) FROM kept)::BIGINT AS final_rows,
       round_even(100.0 * (SELECT count(*) FROM kept) / nullif(count(*), 0), 1) AS retained_pct
FROM parsed""",
)

BAD_TIMESTAMP_ROWS_SQL = _with(
    PARSED_READINGS_CTE, "SELECT meter_id, date, ingested_at FROM parsed WHERE record_datetime IS NULL"
)

SENSOR_GLITCH_ROWS_SQL = _with(
    PARSED_READINGS_CTE,
    "SELECT meter_id, record_datetime, usage_kwh, ingested_at FROM parsed "
    "WHERE record_datetime IS NOT NULL AND usage_kwh < 0",
)

IMPUTE_MEDIANS_SQL = _with(
    PARSED_READINGS_CTE,
    " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, median({c}::DOUBLE) AS median, count_if({c} IS NULL)::BIGINT AS nulls_filled FROM kept"
        for c in FILLED
    ),
)

OUTLIER_CAPS_SQL = _with(
    CLEANED_READINGS_CTE,
    " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, (SELECT {c} FROM caps) AS cap, "
        f"count_if({c} > (SELECT {c} FROM caps))::BIGINT AS rows_capped FROM filled"
        for c in FILLED
    ),
)

KPI_BY_LOAD_TYPE_SQL = _with(
    CLEANED_READINGS_CTE,
    f"""SELECT load_type, {_mean_half_even("usage_kwh", 2)} AS mean,
       round_even(coalesce(sum(usage_kwh::DECIMAL(38,10)), 0)::DOUBLE, 2) AS sum,
       count(usage_kwh)::BIGINT AS count
FROM cleaned WHERE load_type IS NOT NULL GROUP BY load_type ORDER BY load_type""",
)

KPI_BY_DAY_OF_WEEK_SQL = _with(
    CLEANED_READINGS_CTE,
    """SELECT day_of_week,
       round_even(coalesce(sum(usage_kwh::DECIMAL(38,10)), 0)::DOUBLE, 3) AS usage_kwh,
       round_even(coalesce(sum(co2_tco2::DECIMAL(38,10)), 0)::DOUBLE, 3) AS co2_tco2
FROM cleaned WHERE day_of_week IS NOT NULL GROUP BY day_of_week ORDER BY day_of_week""",
)

KPI_WEEKDAY_VS_WEEKEND_SQL = _with(
    CLEANED_READINGS_CTE,
    f"""SELECT week_status, {_mean_half_even("usage_kwh", 2)} AS usage_kwh
FROM cleaned WHERE week_status IS NOT NULL GROUP BY week_status ORDER BY week_status""",
)

KPI_BY_SHIFT_SQL = _with(
    CLEANED_READINGS_CTE,
    f"""SELECT shift, {_mean_half_even("usage_kwh", 2)} AS usage_kwh,
       {_mean_half_even("lagging_current_power_factor", 2)} AS lagging_current_power_factor
FROM cleaned GROUP BY shift ORDER BY shift""",
)

SQL_USAGE_BY_LOAD_TYPE_SQL = _with(
    WAREHOUSE_CTE,
    "SELECT load_type, round(avg(usage_kwh), 2)::DOUBLE AS avg_usage_kwh, count(*)::BIGINT AS records "
    "FROM wh GROUP BY load_type",
)

SQL_USAGE_CO2_BY_DAY_SQL = _with(
    WAREHOUSE_CTE,
    f"""SELECT day_of_week, round(sum(usage_kwh), 2)::DOUBLE AS total_usage_kwh,
       round(sum(co2_tco2), 4)::DOUBLE AS total_co2
FROM wh GROUP BY day_of_week
ORDER BY coalesce(list_position([{", ".join(f"'{d}'" for d in DAY_NAMES)}], day_of_week), 0)""",
)

SQL_USAGE_BY_WEEK_STATUS_SQL = _with(
    WAREHOUSE_CTE,
    "SELECT week_status, round(avg(usage_kwh), 2)::DOUBLE AS avg_usage_kwh FROM wh GROUP BY week_status",
)

SQL_SHIFT_EFFICIENCY_SQL = _with(
    WAREHOUSE_CTE,
    "SELECT shift, round(avg(lagging_power_factor), 2)::DOUBLE AS avg_lagging_pf, "
    "round(avg(usage_kwh), 2)::DOUBLE AS avg_usage_kwh FROM wh GROUP BY shift",
)

TOP_USAGE_INTERVALS_SQL = _with(
    WAREHOUSE_CTE,
    """SELECT row_number() OVER (ORDER BY usage_kwh DESC NULLS LAST, record_datetime, id)::INTEGER AS rank,
       id::BIGINT AS id, meter_id, record_datetime, usage_kwh, load_type
FROM wh ORDER BY usage_kwh DESC NULLS LAST, record_datetime, id LIMIT 50""",
)

DAILY_USAGE_SQL = _with(
    CLEANED_READINGS_CTE,
    """, days AS (
  SELECT unnest(generate_series(min(record_datetime)::DATE, max(record_datetime)::DATE, INTERVAL 1 DAY))::DATE AS day
  FROM cleaned)
SELECT d.day, coalesce(sum(c.usage_kwh), 0)::DOUBLE AS usage_kwh
FROM days d LEFT JOIN cleaned c ON c.record_datetime::DATE = d.day
GROUP BY d.day ORDER BY d.day""",
)

VALIDATE_EXPORTER_CALENDAR_SQL = _with(
    PARSED_READINGS_CTE,
    """, expected AS (
  SELECT meter_id, record_datetime, day_of_week, week_status, nsm,
         dayname(record_datetime) AS expected_day,
         CASE WHEN isodow(record_datetime) <= 5 THEN 'Weekday' ELSE 'Weekend' END AS expected_week_status,
         (hour(record_datetime) * 3600 + minute(record_datetime) * 60)::INTEGER AS expected_nsm
  FROM parsed WHERE record_datetime IS NOT NULL)
SELECT * FROM expected
WHERE day_of_week IS DISTINCT FROM expected_day
   OR week_status IS DISTINCT FROM expected_week_status
   OR nsm IS DISTINCT FROM expected_nsm""",
)

DUPLICATE_READINGS_SQL = f"""
WITH t AS (
  SELECT *, CASE WHEN regexp_full_match(date, '{_LAYOUT}')
                 THEN try_cast(replace(date, 'T', ' ') AS TIMESTAMP) END AS record_datetime
  FROM meter_readings)
SELECT meter_id, record_datetime, count(*)::BIGINT AS copies,
       count(DISTINCT (load_type, {", ".join(MEASURES)}))::BIGINT AS versions,
       min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at
FROM t WHERE record_datetime IS NOT NULL
GROUP BY meter_id, record_datetime HAVING count(*) > 1"""

UNREGISTERED_METER_READINGS_SQL = """
SELECT meter_id, min(plant_code) AS plant_code, count(*)::BIGINT AS readings,
       min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at
FROM meter_readings WHERE meter_id NOT IN (SELECT meter_id FROM meters WHERE meter_id IS NOT NULL)
GROUP BY meter_id"""

REGISTRY_PLANT_CODE_MISMATCH_SQL = """
SELECT m.meter_id, m.plant_code, upper(trim(m.plant_code)) AS normalized_code, p.plant_code AS matched_code
FROM meters m LEFT JOIN plants p ON p.plant_code = upper(trim(m.plant_code))
WHERE m.plant_code NOT IN (SELECT plant_code FROM plants)"""

LATE_ARRIVAL_SUMMARY_SQL = _with(
    PARSED_READINGS_CTE,
    """SELECT record_datetime::DATE AS day, count(*)::BIGINT AS rows,
       count_if(floor(epoch_us(ingested_at - (record_datetime + INTERVAL 15 MINUTE)) / 1e6) > 3600)::BIGINT AS late_rows,
       max(floor(epoch_us(ingested_at - (record_datetime + INTERVAL 15 MINUTE)) / 1e6))::BIGINT AS max_delay_seconds
FROM parsed WHERE record_datetime IS NOT NULL GROUP BY 1""",
)

MONTHLY_USAGE_CO2_BY_PLANT_SQL = _with(
    CLEANED_READINGS_CTE,
    """SELECT plant_code, date_trunc('month', record_datetime)::DATE AS month,
       coalesce(sum(usage_kwh), 0) AS total_usage_kwh, coalesce(sum(co2_tco2), 0) AS total_co2,
       count(DISTINCT meter_id)::BIGINT AS meters
FROM cleaned GROUP BY 1, 2""",
)

RULE_ACCURACY_SQL = _with(
    CLEANED_READINGS_CTE,
    """SELECT count(*)::BIGINT AS rows,
       count_if(load_type = CASE WHEN usage_kwh < 16.5 THEN 'Light_Load' WHEN usage_kwh < 40 THEN 'Medium_Load'
                                 ELSE 'Maximum_Load' END)::BIGINT AS correct,
       round_even(correct / nullif(rows, 0), 4) AS accuracy
FROM cleaned WHERE load_type IS NOT NULL""",
)

HOURLY_LOAD_PROFILE_SQL = _with(
    CLEANED_READINGS_CTE,
    """SELECT hour_of_day, load_type, count(*)::BIGINT AS readings,
       count(*) / sum(count(*)) OVER (PARTITION BY hour_of_day) AS share,
       avg(usage_kwh) AS mean_usage
FROM cleaned WHERE load_type IS NOT NULL GROUP BY 1, 2""",
)

METER_INTERVAL_COVERAGE_SQL = _with(
    PARSED_READINGS_CTE,
    """SELECT meter_id, min(record_datetime) AS first_interval, max(record_datetime) AS last_interval,
       (floor(datediff('minute', min(record_datetime), max(record_datetime)) / 15) + 1)::BIGINT AS expected_intervals,
       count(DISTINCT record_datetime)::BIGINT AS delivered_intervals,
       (floor(datediff('minute', min(record_datetime), max(record_datetime)) / 15) + 1
        - count(DISTINCT record_datetime))::BIGINT AS missing_intervals,
       (count(*) - count(DISTINCT record_datetime))::BIGINT AS extra_rows
FROM parsed WHERE record_datetime IS NOT NULL GROUP BY meter_id""",
)

WEEKDAY_WEEKEND_RATIO_BY_METER_SQL = _with(
    CLEANED_READINGS_CTE,
    """SELECT meter_id,
       avg(usage_kwh) FILTER (WHERE week_status = 'Weekday') AS weekday_mean,
       avg(usage_kwh) FILTER (WHERE week_status = 'Weekend') AS weekend_mean,
       weekend_mean / nullif(weekday_mean, 0) AS ratio
FROM cleaned GROUP BY meter_id""",
)


LOW_POWER_FACTOR_HOURS_BY_PLANT_MONTH_SQL = _with(
    PARSED_READINGS_CTE + """,
intervals AS (
  SELECT plant_code, record_datetime,
         max(struct_pack(at := ingested_at, pf := lagging_current_power_factor)).pf AS pf
  FROM kept WHERE lagging_current_power_factor IS NOT NULL GROUP BY plant_code, meter_id, record_datetime
)""",
    """SELECT plant_code, date_trunc('month', record_datetime)::DATE AS month,
       count_if(pf < 90) * 0.25 AS low_pf_hours,
       count(*)::BIGINT AS readings,
       count_if(pf < 90) / count(*) AS share
FROM intervals GROUP BY 1, 2""",
)


def oracles() -> dict[str, str]:
    """Query name -> DuckDB SQL."""
    return {
        "clean_readings": CLEAN_READINGS_SQL,
        "clean_readings_by_meter": CLEAN_READINGS_BY_METER_SQL,
        "kpi_by_load_type_per_meter": KPI_BY_LOAD_TYPE_PER_METER_SQL,
        "data_quality_report": DATA_QUALITY_REPORT_SQL,
        "bad_timestamp_rows": BAD_TIMESTAMP_ROWS_SQL,
        "sensor_glitch_rows": SENSOR_GLITCH_ROWS_SQL,
        "impute_medians": IMPUTE_MEDIANS_SQL,
        "outlier_caps": OUTLIER_CAPS_SQL,
        "kpi_by_load_type": KPI_BY_LOAD_TYPE_SQL,
        "kpi_by_day_of_week": KPI_BY_DAY_OF_WEEK_SQL,
        "kpi_weekday_vs_weekend": KPI_WEEKDAY_VS_WEEKEND_SQL,
        "kpi_by_shift": KPI_BY_SHIFT_SQL,
        "daily_usage": DAILY_USAGE_SQL,
        "validate_exporter_calendar": VALIDATE_EXPORTER_CALENDAR_SQL,
        "duplicate_readings": DUPLICATE_READINGS_SQL,
        "unregistered_meter_readings": UNREGISTERED_METER_READINGS_SQL,
        "registry_plant_code_mismatch": REGISTRY_PLANT_CODE_MISMATCH_SQL,
        "late_arrival_summary": LATE_ARRIVAL_SUMMARY_SQL,
        "monthly_usage_co2_by_plant": MONTHLY_USAGE_CO2_BY_PLANT_SQL,
        "hourly_load_profile": HOURLY_LOAD_PROFILE_SQL,
        "meter_interval_coverage": METER_INTERVAL_COVERAGE_SQL,
        "weekday_weekend_ratio_by_meter": WEEKDAY_WEEKEND_RATIO_BY_METER_SQL,
        "low_power_factor_hours_by_plant_month": LOW_POWER_FACTOR_HOURS_BY_PLANT_MONTH_SQL,
    }
