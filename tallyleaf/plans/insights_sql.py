"""DuckDB reference queries for the exact (non-approximate) jobs in ``insights``."""

from tallyleaf.plans.shared_sql import sql_finite_or_null, sql_string_list, sql_unpivot
from tallyleaf.plans.stored_model_sql import PREDICTIONS_CTE, WITH_EXPLAINED
from tallyleaf.questionnaire import MEASURE_COLUMNS, PROGRAMME_FACTORS

IMPORTANCE = f"""{WITH_EXPLAINED}
SELECT feature,
    row_number() OVER (ORDER BY round(avg(abs(contribution)), 9) DESC, place)::INT AS rank_no,
    avg(abs(contribution)) AS mean_abs, avg(contribution) AS mean_signed,
    min(contribution) AS lowest, max(contribution) AS highest
FROM explained GROUP BY place, feature"""

RANK_FREQUENCIES = f"""{WITH_EXPLAINED}
SELECT feature, signed_rank AS rank_no, count(*) AS n_children,
    count(*) FILTER (round(contribution, 9) <= 0) AS n_not_positive
FROM explained WHERE signed_rank <= 15 GROUP BY ALL"""

FACILITY_FACTORS = f"""{WITH_EXPLAINED},
means AS (
    SELECT id_facility, place, feature, count(*) AS n, avg(prediction) AS score,
        avg(contribution) AS effect
    FROM explained JOIN forms USING (child_id)
    WHERE feature IN {sql_string_list(PROGRAMME_FACTORS)} GROUP BY ALL
)
SELECT id_facility, max(n) AS n_children, max(score) AS mean_prediction,
    first(feature ORDER BY round(effect, 9) DESC, place) AS best_feature,
    first(effect ORDER BY round(effect, 9) DESC, place) AS best_contribution,
    first(feature ORDER BY round(effect, 9), place) AS worst_feature,
    first(effect ORDER BY round(effect, 9), place) AS worst_contribution
FROM means GROUP BY id_facility"""

FAMILY_CONTRIBUTIONS = f"""{WITH_EXPLAINED},
sums AS (
    SELECT child_id, province, sum(contribution) AS total,
        coalesce(list_filter(
            ['child', 'pra', 'pri', 'teacher', 'obs', 'pqa'], lambda f: contains(feature, f || '_')
        )[1], 'other') AS family
    FROM explained JOIN forms USING (child_id) GROUP BY child_id, province, family
)
SELECT province, family, count(*) AS n_children, avg(total) AS mean_signed,
    avg(abs(total)) AS mean_abs
FROM sums GROUP BY ALL"""

DEPENDENCE_BANDS = f"""{WITH_EXPLAINED},
ranked AS (
    SELECT *, rank() OVER (PARTITION BY feature ORDER BY value NULLS LAST) - 1 AS smaller,
        count(value) OVER (PARTITION BY feature) AS n
    FROM explained
)
SELECT feature, if(value IS NULL, 0, 1 + 10 * smaller // n)::INT AS band_no, count(*) AS n_children,
    min(value) AS low_value, max(value) AS high_value, avg(contribution) AS mean_contribution
FROM ranked GROUP BY ALL"""

FLOOR_EFFECTS = f"""WITH RECURSIVE
floors AS (
    SELECT feature AS factor, unnest([25, 50, 75]) AS floor_pct,
        unnest(quantile_disc(value, [0.25, 0.5, 0.75])) AS floor_value
    FROM (SELECT {sql_unpivot(PROGRAMME_FACTORS, sql_finite_or_null("@"))} FROM child_train)
    WHERE value IS NOT NULL GROUP BY feature
),
entered AS (SELECT child_id, {sql_unpivot(MEASURE_COLUMNS, sql_finite_or_null("@"))} FROM child_test),
raised AS (
    SELECT factor || floor_pct AS split, child_id, floors.*
    FROM entered JOIN floors ON feature = factor AND value < floor_value
),
measured AS MATERIALIZED (
    SELECT 'before' AS split, child_id, place, feature, value FROM entered
    UNION ALL
    SELECT split, child_id, place, feature, if(feature = factor, floor_value, value)
    FROM entered JOIN raised USING (child_id)
),
{PREDICTIONS_CTE},
changes AS (
    SELECT factor, floor_pct, after.prediction - before.prediction AS change
    FROM raised JOIN predicted after USING (split, child_id)
    JOIN predicted before ON before.split = 'before' AND before.child_id = raised.child_id
)
SELECT factor AS feature, floor_pct, floor_value, count(change) AS n_raised,
    count(*) FILTER (change > 1e-9) AS n_improved, avg(change) AS mean_change
FROM floors LEFT JOIN changes USING (factor, floor_pct) GROUP BY ALL"""

LOWEST_SCORES = f"""{WITH_EXPLAINED},
children AS (
    SELECT district_code, child_id, prediction,
        first(feature ORDER BY round(contribution, 9), place) AS worst_feature,
        first(contribution ORDER BY round(contribution, 9), place) AS worst_contribution,
        count(*) FILTER (value IS NULL)::INT AS n_missing
    FROM explained JOIN forms USING (child_id) GROUP BY 1, 2, 3
)
SELECT district_code,
    row_number() OVER (PARTITION BY district_code ORDER BY round(prediction, 9), child_id)::INT
        AS rank_no,
    * EXCLUDE (district_code)
FROM children QUALIFY rank_no <= 20"""
