"""DuckDB reference queries for the exact jobs in ``imputation``, using brute-force kNN search."""

from tallyleaf.plans.derived import DATE_FEATURES, ROW_FEATURES
from tallyleaf.plans.derived_sql import DATE_FEATURES_CTE, ROW_FEATURES_CTE
from tallyleaf.plans.shared_sql import (
    CELLS_CTE,
    FORMS_CTE,
    MEASURES_CTE,
    SCALES_CTE,
    each,
    sql_string_list,
    sql_unpivot,
)
from tallyleaf.questionnaire import MEASURE_COLUMNS

_DERIVED_NUMERIC_COLUMNS = [
    name for name in (*ROW_FEATURES, *DATE_FEATURES) if name != "child_day_elom"
]


def build_distances_cte(
    receiver_filter: str = "true", hidden: str = "false", pairs: str = "true"
) -> str:
    """Build CTEs for squared distances from selected rows of ``measured`` to its training rows."""
    return f"""{SCALES_CTE},
points AS (
    SELECT split, child_id, id_facility,
        list(if({hidden}, NULL, value) ORDER BY place) AS raw,
        list(if({hidden}, NULL, (value - centre) / spread) ORDER BY place) AS z
    FROM measured JOIN scales USING (place, feature) JOIN forms USING (split, child_id) GROUP BY ALL
),
distances AS (
    SELECT r.split, r.child_id, d.child_id AS donor_id,
        len(r.z) * list_avg(list_transform(r.z, lambda x, i: (x - d.z[i]) * (x - d.z[i]))) AS sq
    FROM (SELECT * FROM points WHERE list_count(raw) < len(raw) AND {receiver_filter}) r
    JOIN (SELECT * FROM points WHERE split = 'train') d ON {pairs}
    WHERE sq IS NOT NULL
)"""


IMPUTATION_CTE = """donated AS (
    SELECT gap.split, gap.child_id, gap.place,
        min_by(donor.value, (round(sq, 9), donor_id), 5) AS nearest
    FROM measured gap
    JOIN distances USING (split, child_id)
    JOIN measured donor ON donor.split = 'train' AND donor.child_id = donor_id
        AND donor.place = gap.place
    WHERE gap.value IS NULL AND donor.value IS NOT NULL GROUP BY ALL
),
completed AS (
    SELECT split, child_id, place, feature, value IS NULL AS was_missing,
        coalesce(value, list_avg(nearest), centre) AS filled,
        coalesce(len(nearest), 0)::INT AS n_donors
    FROM measured JOIN scales USING (place, feature)
    LEFT JOIN donated USING (split, child_id, place)
)"""

IMPUTED_MEASURE_EXPRS = each("max(filled) FILTER (feature = '@') AS @", MEASURE_COLUMNS)

# Cleaned forms with derived features: numeric values in ``measured``, strings in ``labelled``.
DERIVED_FEATURES_CTE = f"""{FORMS_CTE}, {CELLS_CTE}, {ROW_FEATURES_CTE}, {DATE_FEATURES_CTE},
derived_numbers AS (
    SELECT split, child_id, {sql_unpivot(_DERIVED_NUMERIC_COLUMNS, "@::DOUBLE")}
    FROM by_row JOIN by_date USING (split, child_id)
),
measured AS MATERIALIZED (
    SELECT c.split, c.child_id, c.place, column_name AS feature,
        if(d.feature IS NULL, num_value, d.value) AS value
    FROM cells c LEFT JOIN derived_numbers d
        ON c.split = d.split AND c.child_id = d.child_id AND column_name = d.feature
    WHERE kind = 'num'
    UNION ALL
    SELECT split, child_id, 2000 + place, feature, value
    FROM derived_numbers WHERE feature NOT IN {sql_string_list(MEASURE_COLUMNS)}
),
labelled AS (
    SELECT split, child_id, place, column_name, text_value FROM cells WHERE kind = 'text'
    UNION ALL
    SELECT split, child_id, 3000, 'child_day_elom', child_day_elom FROM by_date
)"""

NEAREST_CHILDREN = f"""WITH {FORMS_CTE}, {MEASURES_CTE}, {build_distances_cte()}
SELECT split, child_id,
    row_number() OVER (PARTITION BY split, child_id ORDER BY round(sq, 9), donor_id)::INT
        AS rank_no,
    donor_id, sqrt(sq) AS distance
FROM distances WHERE split = 'test' OR child_id <> donor_id QUALIFY rank_no <= 5"""

IMPUTED_MEASURES = f"""WITH {FORMS_CTE}, {MEASURES_CTE}, {build_distances_cte()}, {IMPUTATION_CTE}
SELECT split, child_id, {IMPUTED_MEASURE_EXPRS} FROM completed GROUP BY split, child_id"""

IMPUTED_WITHIN_FACILITY = f"""WITH {FORMS_CTE}, {MEASURES_CTE},
{build_distances_cte(pairs="r.id_facility = d.id_facility")}, {IMPUTATION_CTE}
SELECT split, child_id, feature, filled, n_donors FROM completed WHERE was_missing"""

IMPUTATION_ERRORS = f"""WITH {FORMS_CTE}, {MEASURES_CTE},
{build_distances_cte("split = 'test'", hidden="split = 'test' AND feature = 'child_height'")},
heights AS (SELECT * FROM measured WHERE feature = 'child_height' AND value IS NOT NULL),
donated AS (
    SELECT d.child_id, min_by(value, (round(sq, 9), donor_id), 20) AS nearest
    FROM distances d JOIN heights h ON h.split = 'train' AND h.child_id = donor_id GROUP BY ALL
),
ks AS (SELECT unnest([1, 3, 5, 10, 20]) AS k),
errors AS (
    SELECT k, value, centre - value AS plain,
        coalesce(list_avg(nearest[:k]), centre) - value AS miss
    FROM ks, heights JOIN scales USING (feature) LEFT JOIN donated USING (child_id)
    WHERE split = 'test'
)
SELECT k, count(value) AS n_cells, sqrt(avg(miss * miss)) AS rmse, avg(abs(miss)) AS mae,
    sqrt(avg(plain * plain)) AS baseline_rmse
FROM ks LEFT JOIN errors USING (k) GROUP BY k"""

IMPUTED_MIXED_TYPES = f"""WITH {DERIVED_FEATURES_CTE}, {build_distances_cte()}, {IMPUTATION_CTE}
SELECT split, child_id, feature AS column_name, filled AS num_value, NULL::VARCHAR AS text_value
FROM completed WHERE was_missing
UNION ALL
SELECT split, child_id, column_name, NULL, 'missing' FROM labelled WHERE text_value IS NULL"""
