"""What the jobs compute, stated as plain SQL over the source tables.

Each constant is a DuckDB statement over views named after the source tables
(``person``, ``fam``, ``task``...).  They restate the jobs' results without
any of the Spark code, for cross-checking; run dates are the jobs' defaults.
Counts use ``count(*) FILTER`` and sums are cast, because DuckDB's
``count_if`` and integer ``sum`` return 128-bit integers.
"""

from __future__ import annotations

# Completed years from a date column to 2022-10-22.
_AGE = ("(2022 - year({c}) - CASE WHEN 1022 < month({c}) * 100 + day({c}) "
        "THEN 1 ELSE 0 END)")
_BAND = ("CASE WHEN {a} BETWEEN 0 AND 12 THEN '1 - 12' WHEN {a} BETWEEN 13 AND 16 THEN '13 - 16' "
         "WHEN {a} BETWEEN 17 AND 40 THEN '17 - 40' WHEN {a} BETWEEN 41 AND 64 THEN '41 - 64' "
         "WHEN {a} >= 65 THEN '65+' END")
_TITLE = ("array_to_string(list_transform(range(1, length({c}) + 1), lambda i: CASE WHEN i = 1 OR "
          "NOT regexp_matches(substr({c}, i - 1, 1), '\\p{{L}}') THEN upper(substr({c}, i, 1)) "
          "ELSE lower(substr({c}, i, 1)) END), '')")
_HOURS = "((epoch_us({e}) - epoch_us({s})) / 3.6e9)"
_ISO_DAY = ("CASE WHEN regexp_full_match(trim({c}), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            "THEN CAST(try_strptime(trim({c}), '%Y-%m-%d') AS DATE) END")
_DRAW = "CAST(('0x' || substr(md5({k} || ':{salt}'), 1, 8)) AS BIGINT)"


def _calendar(d: str) -> str:
    return f"""
    CAST(year({d}) * 10000 + month({d}) * 100 + day({d}) AS INTEGER) AS date_key,
    {d} AS date_actual,
    CAST(epoch({d}) AS BIGINT) AS epoch,
    CAST(day({d}) AS VARCHAR) || CASE WHEN day({d}) IN (1, 21, 31) THEN 'st'
        WHEN day({d}) IN (2, 22) THEN 'nd' WHEN day({d}) IN (3, 23) THEN 'rd' ELSE 'th' END AS day_suffix,
    strftime({d}, '%A') AS day_name,
    CAST(isodow({d}) AS INTEGER) AS day_of_week,
    CAST(day({d}) AS INTEGER) AS day_of_month,
    CAST(date_diff('day', date_trunc('quarter', {d})::DATE, {d}) + 1 AS INTEGER) AS day_of_quarter,
    CAST(dayofyear({d}) AS INTEGER) AS day_of_year,
    CAST((day({d}) - 1) // 7 + 1 AS INTEGER) AS week_of_month,
    CAST(weekofyear({d}) AS INTEGER) AS week_of_year,
    strftime({d}, '%G-W%V-%u') AS week_of_year_iso,
    CAST(month({d}) AS INTEGER) AS month_actual,
    strftime({d}, '%B') AS month_name,
    strftime({d}, '%b') AS month_name_abbreviated,
    CAST(quarter({d}) AS INTEGER) AS quarter_actual,
    ['First', 'Second', 'Third', 'Fourth'][quarter({d})] AS quarter_name,
    CAST(year({d}) AS INTEGER) AS year_actual,
    CAST({d} - CAST(isodow({d}) - 1 AS INTEGER) AS DATE) AS first_day_of_week,
    CAST({d} + CAST(7 - isodow({d}) AS INTEGER) AS DATE) AS last_day_of_week,
    date_trunc('month', {d})::DATE AS first_day_of_month,
    last_day({d}) AS last_day_of_month,
    date_trunc('quarter', {d})::DATE AS first_day_of_quarter,
    last_day(date_trunc('quarter', {d})::DATE + INTERVAL 2 MONTH)::DATE AS last_day_of_quarter,
    make_date(year({d}), 1, 1) AS first_day_of_year,
    make_date(year({d}), 12, 31) AS last_day_of_year,
    strftime({d}, '%m%Y') AS mmyyyy,
    strftime({d}, '%m%d%Y') AS mmddyyyy,
    isodow({d}) >= 6 AS weekend_indr"""


# Families with member counts, keyed in fam id order.
FAM_DIM_SQL = """
WITH counts AS (SELECT fam_id, count(*) AS n FROM person WHERE fam_id IS NOT NULL GROUP BY fam_id)
SELECT CAST(row_number() OVER (ORDER BY f.id) AS BIGINT) AS fam_key, f.id AS fam_id,
       f.last_name AS fam_name, CAST(coalesce(c.n, 0) AS BIGINT) AS no_fam_members,
       coalesce(f.fam_city, 'NA') AS fam_city, coalesce(f.fam_state, 'NA') AS fam_state,
       coalesce(f.fam_country, 'NA') AS fam_country, f.fam_wedding_date,
       f.created_at AS fam_date_created, DATE '2022-10-22' AS load_date
FROM fam f LEFT JOIN counts c ON c.fam_id = f.id
"""

# People with a known type and family, cleaned and banded on 2022-10-22.
PERSON_DIM_SQL = f"""
WITH fk AS (SELECT id AS fam_id, row_number() OVER (ORDER BY id) AS fam_key FROM fam),
p AS (SELECT p.*, u.name AS user_type_name, fk.fam_key, {_AGE.format(c="p.dob")} AS age
      FROM person p JOIN user_type u ON p.user_type_id = u.id JOIN fk ON p.fam_id = fk.fam_id),
b AS (SELECT *, {_BAND.format(a="age")} AS band FROM p)
SELECT CAST(row_number() OVER (ORDER BY id) AS BIGINT) AS person_key, id, title,
       first_name || ' ' || last_name AS fullname, user_type_name AS user_type,
       coalesce(member_status, 'Not Member') AS member_status, CAST(fam_key AS BIGINT) AS fam_key,
       coalesce(volunteer_type NOT IN ('', 'Null', 'false'), false) AS volunteer_status,
       {_TITLE.format(c="gender")} AS gender, dob, race, highest_qualification,
       CAST(age AS INTEGER) AS per_age, band AS per_age_interval, employment_status,
       membership_date, CASE WHEN band = '1 - 12' THEN grade ELSE 'Not a Kid' END AS kid_class,
       profession AS per_profession, job_title, hobbies AS per_hobbies,
       coalesce(city, 'NA') AS city, coalesce(state, 'NA') AS state,
       coalesce(country, 'NA') AS country, country_code, conversion_date,
       professional_interests AS interests, industry AS per_industry, join_date AS per_join_date,
       how_join, coalesce(baptism_date NOT IN ('', 'Null'), false) AS baptism_status,
       coalesce(spiritual_challenge, 'NA') AS spiritual_challenge,
       spiritual_challenge AS spiritual_need, 'Matured' AS spiritual_maturity,
       false AS flag_status, DATE '2022-10-22' AS load_date
FROM b
"""

# One row per distinct assignment of an existing task of an existing process.
PROCESS_TASK_DIM_SQL = f"""
WITH a AS (SELECT DISTINCT task_id, followup_user, followup_user_role FROM task_assignee)
SELECT CAST(row_number() OVER (ORDER BY a.task_id NULLS FIRST, a.followup_user NULLS FIRST,
                                        a.followup_user_role NULLS FIRST) AS BIGINT) AS process_key,
       p.process_name, p.process_type,
       {_HOURS.format(s="p.process_actual_starttime", e="p.process_actual_endtime")} AS process_duration,
       p.process_status, t.id AS task_id, t.task_type, t.task_priority, t.task_status,
       {_HOURS.format(s="t.task_actual_startdate", e="t.task_actual_enddate")} AS task_duration,
       a.followup_user, a.followup_user_role, t.task_date_created, t.task_date_completed,
       DATE '2022-10-22' AS load_date, DATE '2022-10-22' AS updated_at, p.id AS process_id, p.person_id
FROM a JOIN task t ON a.task_id = t.id JOIN process p ON t.process_id = p.id
"""

# Per state or province, the first address: people before families, then smallest id.
GEOGRAPHY_DIM_SQL = """
WITH c AS (
  SELECT id, state AS state_province, zip AS zipcode, country_code, country AS country_name, 0 AS src
  FROM person
  UNION ALL
  SELECT id, fam_state, fam_zip, NULL, fam_country, 1 FROM fam),
r AS (SELECT *, row_number() OVER (PARTITION BY state_province ORDER BY src, id) AS rn
      FROM c WHERE state_province IS NOT NULL)
SELECT CAST(row_number() OVER (ORDER BY state_province) AS BIGINT) AS geography_key, state_province,
       zipcode, coalesce(country_code, 'NA') AS country_code,
       coalesce(country_name, 'NA') AS country_name, DATE '2022-10-22' AS load_date
FROM r WHERE rn = 1
"""

PERSON_FACT_SQL = f"""
WITH pd AS ({PERSON_DIM_SQL})
SELECT person_key AS person_fact_key, 20221022 AS date_key, person_key,
       CAST({_AGE.format(c="per_join_date")} * 365 AS INTEGER) AS no_of_days_sincejoined,
       CAST(CASE WHEN {_DRAW.format(k="id", salt="no_of_testimony")} % 19 < 8 THEN 0
                 WHEN {_DRAW.format(k="id", salt="no_of_testimony")} % 19 < 13 THEN 2
                 WHEN {_DRAW.format(k="id", salt="no_of_testimony")} % 19 < 16 THEN 3
                 WHEN {_DRAW.format(k="id", salt="no_of_testimony")} % 19 < 18 THEN 5
                 ELSE 8 END AS INTEGER) AS no_of_testimony,
       CAST({_DRAW.format(k="id", salt="no_of_service_rqst")} % 10 AS INTEGER) AS no_of_service_rqst,
       CAST(round_even({_DRAW.format(k="id", salt="amount_pledged")} % 330000, -3) AS BIGINT)
           AS amount_pledged,
       DATE '2022-10-22' AS load_date
FROM pd
"""

_PERSON_MEASURES = """
  count(DISTINCT id) AS total_population,
  count(*) FILTER (WHERE gender = 'Male') AS no_of_males,
  count(*) FILTER (WHERE gender = 'Female') AS no_of_females,
  count(*) FILTER (WHERE per_age_interval = '1 - 12') AS no_of_kids,
  count(*) FILTER (WHERE per_age_interval = '13 - 16') AS no_of_teenagers,
  count(*) FILTER (WHERE per_age_interval = '17 - 40') AS no_of_youths,
  count(*) FILTER (WHERE per_age_interval = '41 - 64') AS no_of_adults,
  count(*) FILTER (WHERE per_age_interval = '65+') AS no_of_elders,
  count(*) FILTER (WHERE month(dob) = 10 AND day(dob) = 22) AS no_of_birthdays,
  count(*) FILTER (WHERE baptism_status) AS no_of_baptisms,
  count(*) FILTER (WHERE volunteer_status) AS no_of_volunteers,
  count(*) FILTER (WHERE per_join_date = DATE '2022-10-22') AS no_of_new_members,
  count(*) FILTER (WHERE member_status = 'Active') AS no_of_active_members,
  count(*) FILTER (WHERE member_status = 'Inactive') AS no_of_inactive_members,
  count(*) FILTER (WHERE member_status = 'Ex-Member') AS no_of_exmembers,
  count(*) FILTER (WHERE member_status = 'Deceased') AS no_of_deceased_members,
  count(*) FILTER (WHERE user_type = 'Visitor') AS no_of_visitors,
  count(*) FILTER (WHERE conversion_date <= DATE '2022-10-22') AS converted,
  count(*) FILTER (WHERE conversion_date <= DATE '2022-10-22' OR user_type = 'Visitor') AS conv_base
"""

# The organisation snapshot for 2022-10-22.
CHURCH_FACT_SQL = f"""
WITH pd AS ({PERSON_DIM_SQL}), fd AS ({FAM_DIM_SQL}), ptd AS ({PROCESS_TASK_DIM_SQL}),
pm AS (SELECT {_PERSON_MEASURES} FROM pd),
fm AS (SELECT count(DISTINCT fam_id) AS no_of_families, avg(no_fam_members) AS avg_fam_size,
              count(*) FILTER (WHERE month(fam_wedding_date) = 10 AND day(fam_wedding_date) = 22)
                  AS no_of_anniversaries FROM fd),
tk AS (SELECT task_id, any_value(task_status) AS task_status, any_value(task_duration) AS d
       FROM ptd GROUP BY task_id),
tm AS (SELECT count(*) AS no_of_tasks,
              count(*) FILTER (WHERE task_status = 'To Do') AS no_of_tasks_todo,
              count(*) FILTER (WHERE task_status = 'In Progress') AS no_of_tasks_inprogress,
              count(*) FILTER (WHERE task_status = 'Completed') AS no_of_tasks_completed,
              max(d) FILTER (WHERE task_status = 'Completed') AS max_followup_time,
              min(d) FILTER (WHERE task_status = 'Completed') AS min_followup_time,
              avg(d) FILTER (WHERE task_status = 'Completed') AS avg_followup_duration FROM tk),
pr AS (SELECT avg(d) AS followup_completion_time
       FROM (SELECT process_id, any_value(process_duration) AS d FROM ptd GROUP BY process_id)),
vf AS (SELECT count(*) AS no_of_visitors_followedup FROM pd
       WHERE user_type = 'Visitor'
         AND id IN (SELECT person_id FROM ptd WHERE task_status = 'Completed'))
SELECT 20221022 AS date_key, total_population, no_of_families, no_of_males, no_of_females,
       no_of_kids, no_of_teenagers, no_of_youths, no_of_adults, no_of_elders, no_of_birthdays,
       no_of_anniversaries, no_of_baptisms, no_of_new_members, no_of_active_members,
       no_of_inactive_members, no_of_exmembers, no_of_visitors, no_of_deceased_members,
       abs(no_of_active_members - no_of_inactive_members) AS no_of_churned_members,
       total_population - (abs(no_of_active_members - no_of_inactive_members) + no_of_deceased_members)
           AS no_of_retained_members,
       DATE '2022-10-22' AS load_date, avg_fam_size, no_of_volunteers, followup_completion_time,
       max_followup_time, min_followup_time,
       CASE WHEN conv_base > 0 THEN converted / conv_base END AS visitorconversion_rate,
       no_of_tasks, no_of_tasks_todo, no_of_tasks_inprogress, no_of_tasks_completed,
       no_of_visitors_followedup, avg_followup_duration
FROM pm, fm, tm, pr, vf
"""

SQL_EQUIVALENTS: dict[str, str] = {
    "fam_dim": FAM_DIM_SQL,
    "person_dim": PERSON_DIM_SQL,
    "process_task_dim": PROCESS_TASK_DIM_SQL,
    "geography_dim": GEOGRAPHY_DIM_SQL,
    "person_fact": PERSON_FACT_SQL,
    "church_fact": CHURCH_FACT_SQL,
    "date_dim": f"SELECT {_calendar('d')} FROM (SELECT CAST(range AS DATE) AS d FROM "
                "range(DATE '2020-01-01', DATE '2100-01-01', INTERVAL 1 DAY))",
    "calendar_attributes": f"SELECT d, {_calendar('d')} FROM (SELECT DISTINCT task_date_created AS d "
                           "FROM task WHERE task_date_created IS NOT NULL)",
    "order_by_key": "SELECT DISTINCT CAST(year(d) * 10000 + month(d) * 100 + day(d) AS INTEGER) AS date_key, "
                    "d AS date_actual FROM (SELECT task_date_created AS d FROM task) "
                    "WHERE d BETWEEN DATE '2020-01-01' AND DATE '2099-12-31' ORDER BY date_key",
    "date_spine": "SELECT CAST(range AS DATE) AS d FROM (SELECT min(task_date_created) AS lo, "
                  "max(task_date_created) AS hi FROM task), range(lo, hi + INTERVAL 1 DAY, INTERVAL 1 DAY) "
                  "WHERE lo IS NOT NULL",
    "table_scan": "SELECT * FROM person",
    "select_columns": "SELECT id, last_name, first_name, fam_id, dob FROM person",
    "query_scan": "SELECT p.id, p.title, p.first_name, p.middle_name, p.last_name, u.name, p.member_status, "
                  "p.gender, p.dob, p.race, p.highest_qualification, p.zip, p.state, p.country, p.city, "
                  "p.country_code, p.volunteer_type, p.profession, p.job_title, p.hobbies, p.fam_id, p.grade, "
                  "p.employment_status, p.membership_date, p.conversion_date, p.professional_interests, "
                  "p.industry, p.join_date, p.how_join, p.baptism_date, p.spiritual_challenge, "
                  "p.spiritual_need, p.is_flag FROM person p JOIN user_type u ON p.user_type_id = u.id",
    "lookup_join": "SELECT p.id, p.user_type_id, u.name AS user_type FROM person p "
                   "JOIN user_type u ON p.user_type_id = u.id",
    "surrogate_lookup": "SELECT p.id, p.fam_id, f.fam_key FROM person p JOIN (SELECT id, "
                        "CAST(row_number() OVER (ORDER BY id) AS BIGINT) AS fam_key FROM fam) f "
                        "ON p.fam_id = f.id",
    "multiway_join": "SELECT p.id AS process_id, p.person_id, p.process_status, t.id AS task_id, "
                     "t.task_status, a.followup_user, a.followup_user_role FROM task_assignee a "
                     "JOIN task t ON a.task_id = t.id JOIN process p ON t.process_id = p.id",
    "child_count_join": "SELECT f.id AS fam_id, CAST(count(p.fam_id) AS BIGINT) AS no_fam_members "
                        "FROM fam f LEFT JOIN person p ON p.fam_id = f.id GROUP BY f.id",
    "group_count": "SELECT fam_id, count(*) AS n FROM person WHERE fam_id IS NOT NULL GROUP BY fam_id",
    "key_match": "SELECT DISTINCT r.id, CASE WHEN p.id IS NULL THEN 'insert' ELSE 'update' END AS action "
                 "FROM person_revision r LEFT JOIN person p ON r.id = p.id",
    "distinct_rows": "SELECT DISTINCT task_id, followup_user, followup_user_role FROM task_assignee",
    "union_by_name": "SELECT id, state AS state_province, zip AS zipcode, country_code, "
                     "country AS country_name FROM person UNION ALL "
                     "SELECT id, fam_state, fam_zip, NULL, fam_country FROM fam",
    "dedupe_by_key": "SELECT id, state_province, zipcode, country_code, country_name FROM ("
                     "SELECT *, row_number() OVER (PARTITION BY state_province ORDER BY src, id) AS rn FROM ("
                     "SELECT id, state AS state_province, zip AS zipcode, country_code, "
                     "country AS country_name, 0 AS src FROM person UNION ALL "
                     "SELECT id, fam_state, fam_zip, NULL, fam_country, 1 FROM fam) "
                     "WHERE state_province IS NOT NULL) WHERE rn = 1",
    "surrogate_key": "SELECT id, CAST(row_number() OVER (ORDER BY id) AS BIGINT) AS fam_key FROM fam",
    "stable_surrogate_key": "WITH known AS (SELECT id, row_number() OVER (ORDER BY id) AS k FROM person), "
                            "fresh AS (SELECT DISTINCT id FROM person_revision WHERE id NOT IN "
                            "(SELECT id FROM person)) "
                            "SELECT id, CAST(k AS BIGINT) AS person_key FROM known UNION ALL "
                            "SELECT id, CAST((SELECT count(*) FROM person) + row_number() OVER (ORDER BY id) "
                            "AS BIGINT) FROM fresh",
    "constant_columns": "SELECT id, spiritual_challenge, spiritual_challenge AS spiritual_need, "
                        "'Matured' AS spiritual_maturity, false AS flag_status FROM person",
    "audit_stamp": "SELECT id, DATE '2022-10-22' AS load_date FROM fam",
    "fill_defaults": "SELECT id, coalesce(city, 'NA') AS city, coalesce(state, 'NA') AS state, "
                     "coalesce(country, 'NA') AS country, coalesce(spiritual_challenge, 'NA') "
                     "AS spiritual_challenge, coalesce(member_status, 'Not Member') AS member_status "
                     "FROM person",
    "drop_null_keys": "SELECT id, state FROM person WHERE state IS NOT NULL",
    "equality_filter": "SELECT id, first_name FROM person WHERE first_name = 'Luol'",
    "baptism_flag": "SELECT id, baptism_date, coalesce(baptism_date NOT IN ('', 'Null'), false) "
                    "AS baptism_status FROM person",
    "volunteer_flag": "SELECT id, volunteer_type, coalesce(volunteer_type NOT IN ('', 'Null', 'false'), "
                      "false) AS volunteer_status FROM person",
    "age_years": f"SELECT id, CAST({_AGE.format(c='dob')} AS INTEGER) AS per_age FROM person",
    "age_band": f"SELECT id, dob, CAST({_AGE.format(c='dob')} AS INTEGER) AS per_age, "
                f"{_BAND.format(a=_AGE.format(c='dob'))} AS per_age_interval FROM person",
    "kid_class": f"SELECT id, b AS per_age_interval, grade, CASE WHEN b = '1 - 12' THEN grade "
                 f"ELSE 'Not a Kid' END AS kid_class FROM (SELECT id, grade, "
                 f"{_BAND.format(a=_AGE.format(c='dob'))} AS b FROM person)",
    "full_name": "SELECT id, first_name || ' ' || last_name AS fullname FROM person",
    "title_case": f"SELECT id, {_TITLE.format(c='gender')} AS gender_title FROM person",
    "parse_date": f"SELECT id, baptism_date, {_ISO_DAY.format(c='baptism_date')} AS baptism_day FROM person",
    "tenure_days": f"SELECT id, CAST({_AGE.format(c='join_date')} * 365 AS INTEGER) "
                   "AS no_of_days_sincejoined FROM person",
    "duration_hours": f"SELECT id, {_HOURS.format(s='task_actual_startdate', e='task_actual_enddate')} "
                      "AS task_duration FROM task",
    "date_key": "SELECT id, CAST(year(task_date_created) * 10000 + month(task_date_created) * 100 "
                "+ day(task_date_created) AS INTEGER) AS created_key FROM task",
    "uniform_int": f"SELECT id, CAST({_DRAW.format(k='id', salt='no_of_service_rqst')} % 10 AS INTEGER) "
                   "AS no_of_service_rqst FROM person",
    "rounded_amount": f"SELECT id, CAST(round_even({_DRAW.format(k='id', salt='amount_pledged')} % 330000, "
                      "-3) AS BIGINT) AS amount_pledged FROM person",
    "avg_family_size": f"SELECT avg(no_fam_members) AS avg_fam_size FROM ({FAM_DIM_SQL})",
    "distinct_count": f"SELECT (SELECT count(DISTINCT id) FROM ({PERSON_DIM_SQL})) AS total_population, "
                      f"(SELECT count(DISTINCT fam_id) FROM ({FAM_DIM_SQL})) AS no_of_families",
    "gender_counts": f"SELECT count(*) FILTER (WHERE gender = 'Male') AS no_of_males, count(*) FILTER "
                     f"(WHERE gender = 'Female') AS no_of_females FROM ({PERSON_DIM_SQL})",
    "member_age_profile": f"SELECT per_age_interval, count(*) AS people, count(*) FILTER "
                          f"(WHERE member_status = 'Active') AS active FROM ({PERSON_DIM_SQL}) "
                          f"GROUP BY per_age_interval",
    "assignee_task_counts": f"SELECT followup_user, count(DISTINCT task_id) AS tasks, count(DISTINCT "
                            f"CASE WHEN task_status = 'Completed' THEN task_id END) AS completed_tasks "
                            f"FROM ({PROCESS_TASK_DIM_SQL}) GROUP BY followup_user",
}

_PERSON_COLUMNS = [
    "id", "user_type_id", "fam_id", "dob", "membership_date", "conversion_date", "join_date", "is_flag",
    "title", "first_name", "middle_name", "last_name", "member_status", "gender", "race",
    "highest_qualification", "zip", "state", "country", "city", "country_code", "volunteer_type",
    "profession", "job_title", "hobbies", "grade", "employment_status", "professional_interests",
    "industry", "how_join", "baptism_date", "spiritual_challenge", "spiritual_need"]
_RENAMED = {"professional_interests": "interests", "is_flag": "flag_status", "hobbies": "per_hobbies",
            "join_date": "per_join_date", "industry": "per_industry", "profession": "per_profession"}
_AS_TEXT = ", ".join(f"CAST({c} AS VARCHAR) AS {c}" for c in _PERSON_COLUMNS)

# Violations of the person table's load rules.
LOAD_CHECK_SQL = f"""
SELECT 'required' AS rule, 'id' AS column_name, id, CAST(NULL AS VARCHAR) AS value FROM person WHERE id IS NULL
UNION ALL SELECT 'required', 'last_name', id, NULL FROM person WHERE last_name IS NULL
UNION ALL SELECT 'max_length', 'first_name', id, first_name FROM person WHERE length(first_name) > 50
UNION ALL SELECT 'max_length', 'last_name', id, last_name FROM person WHERE length(last_name) > 50
UNION ALL SELECT 'max_length', 'zip', id, zip FROM person WHERE length(zip) > 5
UNION ALL SELECT 'type', 'zip', id, zip FROM person
  WHERE zip IS NOT NULL AND NOT regexp_full_match(trim(zip), '[+-]?[0-9]+')
UNION ALL SELECT 'type', 'baptism_date', id, baptism_date FROM person
  WHERE baptism_date IS NOT NULL AND {_ISO_DAY.format(c="baptism_date")} IS NULL
UNION ALL SELECT 'unique', 'id', id, id FROM person WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
"""


def _orphans(child: str, col: str, parent: str) -> str:
    return (f"SELECT '{child}', 'orphan', '{col}', count(*) FROM {child} WHERE {col} IS NOT NULL "
            f"AND {col} NOT IN (SELECT id FROM {parent} WHERE id IS NOT NULL)")


SOURCE_QUALITY_REPORT_SQL = " UNION ALL ".join(
    [f"SELECT '{t}' AS table_name, 'null_key' AS rule, '{c}' AS column_name, count(*) FILTER "
     f"(WHERE {c} IS NULL) AS violations FROM {t}"
     for t, c in [("user_type", "id"), ("person", "id"), ("fam", "id"), ("process", "id"),
                  ("task", "id"), ("person_revision", "id"), ("task_assignee", "task_id")]]
    + [f"SELECT '{t}', 'duplicate_key', 'id', CAST(coalesce(sum(n), 0) AS BIGINT) FROM "
       f"(SELECT count(*) AS n FROM {t} WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)"
       for t in ["user_type", "person", "fam", "process", "task"]]
    + [_orphans("person", "user_type_id", "user_type"), _orphans("person_revision", "user_type_id", "user_type"),
       _orphans("person", "fam_id", "fam"), _orphans("person_revision", "fam_id", "fam"),
       _orphans("process", "person_id", "person"), _orphans("task_assignee", "followup_user", "person"),
       _orphans("task", "process_id", "process"), _orphans("task_assignee", "task_id", "task")]
    + [f"SELECT '{t}', 'duplicate_row', NULL, (SELECT count(*) FROM {t}) - "
       f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {t}))" for t in ["task_assignee", "person_revision"]])

_KEY_OF = "(year({d}) * 10000 + month({d}) * 100 + day({d}))"

# The snapshot of every day from 2022-10-01 to 2022-10-22.
CHURCH_FACT_BACKFILL_SQL = f"""
WITH pd AS ({PERSON_DIM_SQL}), fd AS ({FAM_DIM_SQL}), ptd AS ({PROCESS_TASK_DIM_SQL}),
days AS (SELECT CAST(range AS DATE) AS d FROM range(DATE '2022-10-01', DATE '2022-10-23', INTERVAL 1 DAY)),
pa AS (SELECT days.d, pd.*, CAST(floor(({_KEY_OF.format(d="days.d")} - {_KEY_OF.format(d="pd.dob")}) / 10000.0)
                                  AS INTEGER) AS age_d FROM days CROSS JOIN pd),
pb AS (SELECT *, {_BAND.format(a="age_d")} AS band_d FROM pa),
pm AS (SELECT d, count(DISTINCT id) AS total_population,
              count(*) FILTER (WHERE gender = 'Male') AS no_of_males,
              count(*) FILTER (WHERE gender = 'Female') AS no_of_females,
              count(*) FILTER (WHERE band_d = '1 - 12') AS no_of_kids,
              count(*) FILTER (WHERE band_d = '13 - 16') AS no_of_teenagers,
              count(*) FILTER (WHERE band_d = '17 - 40') AS no_of_youths,
              count(*) FILTER (WHERE band_d = '41 - 64') AS no_of_adults,
              count(*) FILTER (WHERE band_d = '65+') AS no_of_elders,
              count(*) FILTER (WHERE month(dob) = month(d) AND day(dob) = day(d)) AS no_of_birthdays,
              count(*) FILTER (WHERE baptism_status) AS no_of_baptisms,
              count(*) FILTER (WHERE volunteer_status) AS no_of_volunteers,
              count(*) FILTER (WHERE per_join_date = d) AS no_of_new_members,
              count(*) FILTER (WHERE member_status = 'Active') AS no_of_active_members,
              count(*) FILTER (WHERE member_status = 'Inactive') AS no_of_inactive_members,
              count(*) FILTER (WHERE member_status = 'Ex-Member') AS no_of_exmembers,
              count(*) FILTER (WHERE member_status = 'Deceased') AS no_of_deceased_members,
              count(*) FILTER (WHERE user_type = 'Visitor') AS no_of_visitors,
              count(*) FILTER (WHERE conversion_date <= d) AS converted,
              count(*) FILTER (WHERE conversion_date <= d OR user_type = 'Visitor') AS conv_base
       FROM pb GROUP BY d),
fm AS (SELECT count(DISTINCT fam_id) AS no_of_families, avg(no_fam_members) AS avg_fam_size FROM fd),
an AS (SELECT d, count(*) FILTER (WHERE month(fam_wedding_date) = month(d) AND day(fam_wedding_date) = day(d))
              AS no_of_anniversaries FROM days CROSS JOIN fd GROUP BY d),
tk AS (SELECT task_id, any_value(task_status) AS task_status, any_value(task_duration) AS dd
       FROM ptd GROUP BY task_id),
tm AS (SELECT count(*) AS no_of_tasks,
              count(*) FILTER (WHERE task_status = 'To Do') AS no_of_tasks_todo,
              count(*) FILTER (WHERE task_status = 'In Progress') AS no_of_tasks_inprogress,
              count(*) FILTER (WHERE task_status = 'Completed') AS no_of_tasks_completed,
              max(dd) FILTER (WHERE task_status = 'Completed') AS max_followup_time,
              min(dd) FILTER (WHERE task_status = 'Completed') AS min_followup_time,
              avg(dd) FILTER (WHERE task_status = 'Completed') AS avg_followup_duration FROM tk),
pr AS (SELECT avg(dd) AS followup_completion_time
       FROM (SELECT process_id, any_value(process_duration) AS dd FROM ptd GROUP BY process_id)),
vf AS (SELECT count(*) AS no_of_visitors_followedup FROM pd
       WHERE user_type = 'Visitor' AND id IN (SELECT person_id FROM ptd WHERE task_status = 'Completed'))
SELECT CAST({_KEY_OF.format(d="days.d")} AS INTEGER) AS date_key, total_population, no_of_families,
       no_of_males, no_of_females, no_of_kids, no_of_teenagers, no_of_youths, no_of_adults, no_of_elders,
       no_of_birthdays, no_of_anniversaries, no_of_baptisms, no_of_new_members, no_of_active_members,
       no_of_inactive_members, no_of_exmembers, no_of_visitors, no_of_deceased_members,
       abs(no_of_active_members - no_of_inactive_members) AS no_of_churned_members,
       total_population - (abs(no_of_active_members - no_of_inactive_members) + no_of_deceased_members)
           AS no_of_retained_members,
       days.d AS load_date, avg_fam_size, no_of_volunteers, followup_completion_time, max_followup_time,
       min_followup_time, CASE WHEN conv_base > 0 THEN converted / conv_base END AS visitorconversion_rate,
       no_of_tasks, no_of_tasks_todo, no_of_tasks_inprogress, no_of_tasks_completed,
       no_of_visitors_followedup, avg_followup_duration
FROM days JOIN pm ON pm.d = days.d JOIN an ON an.d = days.d, fm, tm, pr, vf
"""

SQL_EQUIVALENTS.update({
    "church_fact_backfill": CHURCH_FACT_BACKFILL_SQL,
    "members_by_state": f"""
        WITH pd AS ({PERSON_DIM_SQL}), g AS ({GEOGRAPHY_DIM_SQL})
        SELECT g.geography_key, s.state, s.people, s.active FROM
          (SELECT state, count(*) AS people, count(*) FILTER (WHERE member_status = 'Active') AS active
           FROM pd GROUP BY state) s LEFT JOIN g ON g.state_province = s.state""",
    "rename_columns": "SELECT " + ", ".join(
        f"{c} AS {_RENAMED.get(c, c)}" for c in _PERSON_COLUMNS) + " FROM person",
    "conform_to_target": "SELECT CAST(NULL AS BIGINT) AS fam_key, id AS fam_id, last_name AS fam_name, "
                         "CAST(NULL AS BIGINT) AS no_fam_members, fam_city, fam_state, fam_country, "
                         "fam_wedding_date, created_at AS fam_date_created, CAST(NULL AS DATE) AS load_date "
                         "FROM fam",
    "followup_backlog": """
        WITH t AS (SELECT * FROM task WHERE task_date_created IS NOT NULL AND (task_date_completed IS NOT NULL
                   OR coalesce(lower(trim(task_status)) NOT IN ('cancelled', 'completed', 'done'), true))),
        days AS (SELECT CAST(range AS DATE) AS d FROM (SELECT min(task_date_created) AS lo FROM t),
                 range(lo, DATE '2022-10-23', INTERVAL 1 DAY))
        SELECT days.d, CAST(count(t.id) AS BIGINT) AS open_tasks FROM days LEFT JOIN t
          ON t.task_date_created <= days.d
         AND (t.task_date_completed IS NULL OR greatest(t.task_date_created, t.task_date_completed) > days.d)
        GROUP BY days.d""",
    "monthly_joiners": f"""
        SELECT join_month, joiners, CAST(sum(joiners) OVER (ORDER BY join_month) AS BIGINT) AS members_to_date
        FROM (SELECT CAST(date_trunc('month', per_join_date) AS DATE) AS join_month, count(*) AS joiners
              FROM ({PERSON_DIM_SQL}) WHERE per_join_date <= DATE '2022-10-22' GROUP BY 1)""",
})

MEMBERSHIP_MOVEMENT_SQL = """
WITH ends AS (SELECT CAST(range AS DATE) AS d FROM range(DATE '2022-10-22', DATE '2022-10-31', INTERVAL 1 DAY)),
ids AS (SELECT id FROM person UNION SELECT id FROM person_revision),
latest AS (SELECT d, id, member_status, extracted_at FROM ends JOIN person_revision ON CAST(extracted_at AS DATE) <= d
           QUALIFY row_number() OVER (PARTITION BY d, id ORDER BY extracted_at DESC, member_status NULLS FIRST) = 1),
removed AS (SELECT d, person_id, max(removed_at) AS removed_at FROM ends JOIN person_removal ON CAST(removed_at AS DATE) <= d GROUP BY ALL),
standing AS (
    SELECT e.d, i.id, CASE WHEN l.id IS NULL THEN p.member_status ELSE l.member_status END AS status,
           (p.id IS NOT NULL OR l.id IS NOT NULL) AND (r.person_id IS NULL OR coalesce(l.extracted_at > r.removed_at, false)) AS present
    FROM ends e CROSS JOIN ids i LEFT JOIN person p ON p.id = i.id LEFT JOIN latest l ON l.d = e.d AND l.id = i.id
    LEFT JOIN removed r ON r.d = e.d AND r.person_id = i.id),
moves AS (SELECT b.d, a.present AS was_here, b.present AS is_here, a.status AS was, b.status AS now_is
          FROM standing a JOIN standing b ON a.id = b.id AND b.d = a.d + 1),
lines AS (
    SELECT d, was AS member_status, 1 AS opening, 0 AS joined, 0 AS changed_in,
           CAST(is_here AND was IS DISTINCT FROM now_is AS INTEGER) AS changed_out, CAST(NOT is_here AS INTEGER) AS departed, 0 AS closing
    FROM moves WHERE was_here
    UNION ALL
    SELECT d, now_is, 0, CAST(NOT was_here AS INTEGER), CAST(was_here AND was IS DISTINCT FROM now_is AS INTEGER), 0, 0, 1
    FROM moves WHERE is_here)
SELECT d AS day, member_status, CAST(sum(opening) AS BIGINT) AS opening, CAST(sum(joined) AS BIGINT) AS joined,
       CAST(sum(changed_in) AS BIGINT) AS changed_in, CAST(sum(changed_out) AS BIGINT) AS changed_out,
       CAST(sum(departed) AS BIGINT) AS departed, CAST(sum(closing) AS BIGINT) AS closing
FROM lines GROUP BY d, member_status"""


def _agreed(part: str, through: str) -> str:
    """The value of ``part`` on which nine tenths of the people with the same ``through`` agree."""
    return (f"(SELECT max(v) FROM (SELECT {part} AS v, count(*) AS n, sum(count(*)) OVER () AS people FROM person o "
            f"WHERE o.{through} = p.{through} AND o.{part} IS NOT NULL GROUP BY {part}) WHERE 10 * n >= 9 * people)")


_REPAIRED = {part: "coalesce(" + ", ".join([f"p.{part}", *[_agreed(part, t) for t in through]]) + ")" for part, through in {
    "city": ["zip"], "state": ["zip", "city"], "country": ["zip", "city", "state", "country_code"],
    "country_code": ["zip", "city", "state", "country"]}.items()}
ADDRESS_REPAIR_SQL = (
    "SELECT r.*, CAST(" + " + ".join(f"CAST(p.{c} IS NULL AND r.{c} IS NOT NULL AS INTEGER)" for c in _REPAIRED) + " AS INTEGER) AS filled "
    "FROM (SELECT p.id, " + ", ".join(f"{sql} AS {c}" for c, sql in _REPAIRED.items()) + " FROM person p) r JOIN person p ON p.id = r.id")

PEOPLE_RELEASE_SQL = f"""
WITH a AS (SELECT *, count(*) OVER (PARTITION BY per_age_interval, gender, country, state) AS n FROM ({PERSON_DIM_SQL})),
b AS (SELECT * REPLACE (CASE WHEN n >= 5 THEN state END AS state) FROM a),
c AS (SELECT *, count(*) OVER (PARTITION BY per_age_interval, gender, country, state) AS m FROM b),
d AS (SELECT * REPLACE (CASE WHEN state IS NOT NULL OR m >= 5 THEN country END AS country) FROM c),
e AS (SELECT *, count(*) OVER (PARTITION BY per_age_interval, gender, country, state) AS k FROM d)
SELECT per_age_interval, gender, country, state, user_type, member_status, volunteer_status, baptism_status
FROM e WHERE state IS NOT NULL OR country IS NOT NULL OR k >= 5"""

# Openings sort before closings of the same instant; repeated steps in one direction change nothing.
FOLLOWUP_WATCH_SQL = """
WITH steps AS (SELECT process_id, event_at, event IN ('Opened', 'Reopened') AS opens FROM process_event
               WHERE event IN ('Opened', 'Reopened', 'Completed', 'Cancelled')),
changes AS (SELECT * FROM steps
            QUALIFY opens <> coalesce(lag(opens) OVER (PARTITION BY process_id ORDER BY event_at, opens DESC), false)),
still_open AS (SELECT process_id, max(event_at) FILTER (WHERE opens) AS open_since, count(*) FILTER (WHERE opens) AS times_opened
               FROM changes GROUP BY process_id HAVING count(*) FILTER (WHERE opens) > count(*) FILTER (WHERE NOT opens))
SELECT o.process_id, p.person_id, p.process_type, o.open_since, o.times_opened,
       (SELECT max(event_at) FROM process_event e WHERE e.process_id = o.process_id) AS last_event_at
FROM still_open o LEFT JOIN process p ON p.id = o.process_id"""

SQL_EQUIVALENTS.update({
    "membership_movement": MEMBERSHIP_MOVEMENT_SQL,
    "address_repair": ADDRESS_REPAIR_SQL,
    "people_release": PEOPLE_RELEASE_SQL,
    "followup_watch": FOLLOWUP_WATCH_SQL,
})

_SNAPSHOT_COLUMNS = {
    "age_band_counts": ["no_of_kids", "no_of_teenagers", "no_of_youths", "no_of_adults", "no_of_elders"],
    "visitor_count": ["no_of_visitors"],
    "flag_counts": ["no_of_baptisms", "no_of_volunteers"],
    "member_status_counts": ["no_of_active_members", "no_of_inactive_members", "no_of_exmembers",
                             "no_of_deceased_members"],
    "churn_retention": ["no_of_churned_members", "no_of_retained_members"],
    "anniversary_counts": ["no_of_birthdays", "no_of_anniversaries"],
    "new_member_count": ["no_of_new_members"],
    "visitor_conversion_rate": ["visitorconversion_rate"],
    "visitors_followed_up": ["no_of_visitors_followedup"],
    "task_status_counts": ["no_of_tasks", "no_of_tasks_todo", "no_of_tasks_inprogress",
                           "no_of_tasks_completed"],
    "followup_time_stats": ["max_followup_time", "min_followup_time", "avg_followup_duration"],
    "followup_completion_time": ["followup_completion_time"],
    "snapshot_row": ["total_population", "no_of_families", "avg_fam_size", "no_of_tasks"],
}
for _name, _cols in _SNAPSHOT_COLUMNS.items():
    SQL_EQUIVALENTS[_name] = f"SELECT {', '.join(_cols)} FROM ({CHURCH_FACT_SQL})"
