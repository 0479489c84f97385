"""Column definitions for a child's form, in table order, and the schemas built from them."""

from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

KEY = "child_id"
LINE = "line_no"
LABEL = "target"
FACILITY = "id_facility"

SPLIT = "split"
TRAIN = "train"
TEST = "test"

UPDATE_KEY = "update_id"
RECEIVED_AT = "received_at"
EDITED_AT = "edited_at"

# Columns that identify, order or label a form. They are excluded from rules and features.
METADATA_COLUMNS = (SPLIT, KEY, LINE, LABEL, UPDATE_KEY, RECEIVED_AT, EDITED_AT)

# Categorical columns stored as numeric codes.
CODE_COLUMNS = ("district_code", "survey_year")

DATE_COLUMNS = (
    "child_date",
    "child_dob",
    "child_enrolment_date",
    "pra_date",
    "pri_date",
    "obs_date",
    "pqa_date",
)

MEASURE_COLUMNS = (
    "child_age",
    "child_height",
    "child_weight",
    "child_days_absent",
    "child_observe_total",
    "teacher_social_total",
    "teacher_emotional_total",
    "teacher_duration",
    "pra_class_space",
    "pra_class_size",
    "pra_experience",
    "count_pra_helpers",
    "pri_fees_amount",
    "pri_subsidy",
    "pri_staff_count",
    "pri_children_enrolled",
    "pri_year_opened",
    "obs_books",
    "obs_rooms",
    "pqa_score_teaching",
    "pqa_score_environment",
    "longitude",
    "latitude",
    "form_version",
)

CATEGORY_COLUMNS = (
    "child_gender",
    "child_languages",
    "child_consent",
    "province",
    "facility_type",
    "pra_training",
)

# Questions with ordinal answers. Their scales are defined in the codebook table.
ORDINAL_COLUMNS = (
    "child_years_in_programme",
    "child_observe_attentive",
    "child_observe_concentrated",
    "child_observe_diligent",
    "child_observe_interested",
    "pra_engaged",
    "pra_salary",
    "pra_motivate_support",
    "pra_motivate_recognition",
    "pra_motivate_mentoring",
    "pra_previous",
    "pri_separate",
    "pri_bank",
    "pri_registered_partial",
    "pri_registered_programme",
    "pri_registered_dsd",
    "pri_attendance",
    "pri_fees_paid_proportion",
    "pri_education",
    "pri_same_language",
    "pri_location",
    "pri_support_dsd",
    "pri_support_dbe",
    "pri_support_municipality",
    "pri_support_ngo",
    "pri_support_frequency",
    "pri_staff_employed",
    "pri_covid_staff_salaries",
    "pri_food_parents_breakfast",
    "pri_food_parents_morning",
    "pri_food_parents_lunch",
    "pri_food_parents_afternoon",
    "pri_parents_frequency",
    "pri_parents_contact",
    "pri_parents_activities",
    "pri_transport",
    "teacher_social_peers",
    "teacher_social_nonaggressive",
    "teacher_social_cooperate",
    "teacher_social_assistance",
    "teacher_social_ideas",
    "teacher_social_initiative",
    "teacher_emotional_understand",
    "teacher_emotional_appropriate",
    "teacher_emotional_independent",
    "teacher_emotional_adjust",
    "teacher_emotional_confidence",
    "teacher_emotional_selfstarter",
    "teacher_social_met",
    "teacher_emotional_met",
    "teacher_selfcare_met",
    "obs_water",
    "obs_building",
    "obs_condition_equipment",
    "obs_material_display",
    "certificate_registration_partial",
    "certificate_registration_program",
    "certificate_registration_npo",
    "certificate_register",
    "grade_r",
    "urban",
    "plan",
    "ses_cat",
    "pqa_relationships_peers",
    "pqa_relationships_staff",
    "pqa_relationships_acknowledge",
    "pqa_relationships_discipline",
)

# Ordinal columns whose answers are wrapped in bold markup.
MARKUP_COLUMNS = tuple(
    name for name in ORDINAL_COLUMNS if name.startswith("pqa_relationships_")
)

NOTE_COLUMNS = ("child_notes", "pra_comments", "pri_other_funding", "obs_remarks")

FORM_COLUMNS = (
    FACILITY,
    *CODE_COLUMNS,
    *DATE_COLUMNS,
    *MEASURE_COLUMNS,
    *CATEGORY_COLUMNS,
    *ORDINAL_COLUMNS,
    *NOTE_COLUMNS,
)

# Unordered categorical columns, and columns that are numeric or get ordinal-encoded.
NOMINAL_COLUMNS = (*CODE_COLUMNS, *CATEGORY_COLUMNS)
ANSWER_COLUMNS = (*MEASURE_COLUMNS, *ORDINAL_COLUMNS)

# A column belongs to a questionnaire if its name contains the family followed by an underscore:
# child, practitioner, principal, teacher, site observation, certificates, programme quality.
COLUMN_FAMILIES = ("child", "pra", "pri", "teacher", "obs", "certificate", "pqa")

# Measures that are actionable because they describe the programme rather than the child.
PROGRAMME_FACTORS = tuple(
    name
    for name in MEASURE_COLUMNS
    if any(family in name for family in ("pra_", "pri_", "obs_", "pqa_"))
)

COLUMN_TYPES = {
    **dict.fromkeys(
        (KEY, *DATE_COLUMNS, *CATEGORY_COLUMNS, *ORDINAL_COLUMNS, *NOTE_COLUMNS),
        StringType(),
    ),
    **dict.fromkeys((LINE, FACILITY, *CODE_COLUMNS), LongType()),
    **dict.fromkeys((LABEL, *MEASURE_COLUMNS), DoubleType()),
}

# Schema of a record in a raw labelled export.
RECORD_SCHEMA = StructType(
    [StructField(name, COLUMN_TYPES[name]) for name in (KEY, *FORM_COLUMNS, LABEL)]
)
