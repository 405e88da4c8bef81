import pytest

from entityframe.plans import catalog, clinical, encounters, quality, questions, records, runs, treatments
from tests.conftest import data_dir
from tests.sqlcheck import assert_matches

CASES = [
    (clinical.clinical_activity_summary, clinical.CLINICAL_ACTIVITY_SUMMARY_SQL),
    (clinical.clinical_record_count, clinical.CLINICAL_RECORD_COUNT_SQL),
    (clinical.patient_demographics, clinical.PATIENT_DEMOGRAPHICS_SQL),
    (clinical.healthcare_summary, clinical.HEALTHCARE_SUMMARY_SQL),
    (records.entity_roster, records.ENTITY_ROSTER_SQL),
    (records.roster_semi_join, records.ROSTER_SEMI_JOIN_SQL),
    (records.entity_coverage, records.ENTITY_COVERAGE_SQL),
    (records.text_search, records.TEXT_SEARCH_SQL),
    (records.orphan_rows, records.ORPHAN_ROWS_SQL),
    (records.resolve_entity_key, records.RESOLVE_ENTITY_KEY_SQL),
    (records.drop_duplicate_columns, records.DROP_DUPLICATE_COLUMNS_SQL),
    (records.sanitize_columns, records.SANITIZE_COLUMNS_SQL),
    (runs.run_summary, runs.RUN_SUMMARY_SQL),
    (runs.run_verdict, runs.RUN_VERDICT_SQL),
    (runs.top_errors, runs.TOP_ERRORS_SQL),
    (runs.successful_sample, runs.SUCCESSFUL_SAMPLE_SQL),
    (runs.query_success_by_name, runs.QUERY_SUCCESS_BY_NAME_SQL),
    (runs.slowest_patients, runs.SLOWEST_PATIENTS_SQL),
    (runs.patient_run_history, runs.PATIENT_RUN_HISTORY_SQL),
    (runs.run_regressions, runs.RUN_REGRESSIONS_SQL),
    (quality.observation_value_profile, quality.OBSERVATION_VALUE_PROFILE_SQL),
    (quality.patient_table_spans, quality.PATIENT_TABLE_SPANS_SQL),
    (quality.claims_totals_per_patient, quality.CLAIMS_TOTALS_PER_PATIENT_SQL),
    (quality.roster_duplicates, quality.ROSTER_DUPLICATES_SQL),
    (quality.battery_readiness, quality.BATTERY_READINESS_SQL),
    (quality.encounter_costs_per_payer, quality.ENCOUNTER_COSTS_PER_PAYER_SQL),
    (quality.payer_periods_per_patient, quality.PAYER_PERIODS_PER_PATIENT_SQL),
    (encounters.encounter_coverage_check, encounters.ENCOUNTER_COVERAGE_CHECK_SQL),
    (treatments.medication_response, treatments.MEDICATION_RESPONSE_SQL),
    (treatments.allergy_medication_conflicts, treatments.ALLERGY_MEDICATION_CONFLICTS_SQL),
    (questions.prompt_patient_search, questions.PROMPT_PATIENT_SEARCH_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, sf, job, sql):
    folder = data_dir(sf)
    assert_matches(job(spark, folder), folder, sql)


def test_dedupe_counts_match_sql(spark, scratch):
    folder = data_dir("odd")
    assert_matches(quality.dedupe_source_rows(spark, folder, scratch + "/clean"), folder,
                   quality.DEDUPE_SOURCE_ROWS_SQL)


def test_published_catalog_answers_like_the_summary(spark, scratch):
    folder = data_dir("sf0.01")
    assert_matches(catalog.adhoc_sql(spark, folder, out=scratch + "/wide"), folder,
                   clinical.CLINICAL_ACTIVITY_SUMMARY_SQL)
