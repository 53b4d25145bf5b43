"""Jobs against their reference SQL, on the smallest tables and on the odd-rows copy."""

import os

import pytest

from clinimerge.plans import audit, billing, checks, facts, identity, ingest, registrations, results, streams

from .oracle import assert_same_bag

CASES = [
    (billing.daily_distinct_counts, billing.DAILY_DISTINCT_COUNTS_SQL),
    (billing.bill_headers, billing.BILL_HEADERS_SQL),
    (billing.flag_orphan_lines, billing.FLAG_ORPHAN_LINES_SQL),
    (billing.derive_line_amounts, billing.DERIVE_LINE_AMOUNTS_SQL),
    (billing.reconcile_invoices, billing.RECONCILE_INVOICES_SQL),
    (billing.tests_booked_together, billing.TESTS_BOOKED_TOGETHER_SQL),
    (results.result_turnaround, results.RESULT_TURNAROUND_SQL),
    (billing.decode_codes, billing.DECODE_CODES_SQL),
    (billing.join_invoice_product_codes, billing.JOIN_INVOICE_PRODUCT_CODES_SQL),
    (billing.booking_net_totals, billing.BOOKING_NET_TOTALS_SQL),
    (billing.earliest_bill_versions, billing.EARLIEST_BILL_VERSIONS_SQL),
    (registrations.current_patient_code, registrations.CURRENT_PATIENT_CODE_SQL),
    (registrations.flag_key_conflicts, registrations.FLAG_KEY_CONFLICTS_SQL),
    (registrations.flag_bad_registrations, registrations.FLAG_BAD_REGISTRATIONS_SQL),
    (results.clean_labels, results.CLEAN_LABELS_SQL),
    (results.stamp_biomarkers, results.STAMP_BIOMARKERS_SQL),
    (results.conform_results, results.CONFORM_RESULTS_SQL),
    (checks.table_row_counts, checks.TABLE_ROW_COUNTS_SQL),
    (checks.slow_task_report, checks.SLOW_TASK_REPORT_SQL),
    (billing.flag_bad_bill_lines, billing.FLAG_BAD_BILL_LINES_SQL),
    (billing.allocate_package_amounts, billing.ALLOCATE_PACKAGE_AMOUNTS_SQL),
    (billing.resolve_referrer, billing.RESOLVE_REFERRER_SQL),
    (billing.extend_centres, billing.EXTEND_CENTRES_SQL),
    (billing.extend_referrers, billing.EXTEND_REFERRERS_SQL),
    (billing.extend_item_catalog, billing.EXTEND_ITEM_CATALOG_SQL),
    (billing.item_name_groups, billing.ITEM_NAME_GROUPS_SQL),
    (registrations.clean_demographics, registrations.CLEAN_DEMOGRAPHICS_SQL),
    (registrations.conform_registrations, registrations.CONFORM_REGISTRATIONS_SQL),
    (results.flag_bad_lab_results, results.FLAG_BAD_LAB_RESULTS_SQL),
    (ingest.extract_registrations_increment, ingest.EXTRACT_REGISTRATIONS_INCREMENT_SQL),
    (ingest.extract_bill_lines_increment, ingest.EXTRACT_BILL_LINES_INCREMENT_SQL),
    (ingest.extract_lab_results_increment, ingest.EXTRACT_LAB_RESULTS_INCREMENT_SQL),
    (ingest.advance_watermarks, ingest.ADVANCE_WATERMARKS_SQL),
    (ingest.load_master_file, ingest.LOAD_MASTER_FILE_SQL),
    (registrations.clean_names, registrations.CLEAN_NAMES_SQL),
    (registrations.clean_emails, registrations.CLEAN_EMAILS_SQL),
    (registrations.clean_phones, registrations.CLEAN_PHONES_SQL),
    (registrations.registration_fingerprints, registrations.REGISTRATION_FINGERPRINTS_SQL),
    (registrations.cleanse_registrations, registrations.CLEANSE_REGISTRATIONS_SQL),
    (registrations.dedupe_registrations, registrations.DEDUPE_REGISTRATIONS_SQL),
    (identity.collect_identifier_evidence, registrations.COLLECT_IDENTIFIER_EVIDENCE_SQL),
    (identity.find_shared_identifiers, registrations.FIND_SHARED_IDENTIFIERS_SQL),
    (identity.attach_match_keys, identity.ATTACH_MATCH_KEYS_SQL),
    (identity.attach_email_ids, identity.ATTACH_EMAIL_IDS_SQL),
    (identity.exact_match_edges, identity.EXACT_MATCH_EDGES_SQL),
    (identity.propagate_min_id, identity.PROPAGATE_MIN_ID_SQL),
    (identity.relabel_person_ids, identity.RELABEL_PERSON_IDS_SQL),
    (identity.person_clusters_fixpoint, identity.PERSON_CLUSTERS_FIXPOINT_SQL),
    (identity.blocking_keys, identity.BLOCKING_KEYS_SQL),
    (identity.candidate_pairs, identity.CANDIDATE_PAIRS_SQL),
    (identity.match_by_edit_distance, identity.MATCH_BY_EDIT_DISTANCE_SQL),
    (identity.distinct_people, identity.DISTINCT_PEOPLE_SQL),
    (identity.encounter_lookup, identity.ENCOUNTER_LOOKUP_SQL),
    (identity.attach_nameless_records, identity.ATTACH_NAMELESS_RECORDS_SQL),
    (audit.person_merge_audit, audit.PERSON_MERGE_AUDIT_SQL),
    (audit.fact_person_consistency, audit.FACT_PERSON_CONSISTENCY_SQL),
    (identity.min_person_per_patient, identity.MIN_PERSON_PER_PATIENT_SQL),
    (ingest.refresh_table, ingest.REFRESH_TABLE_SQL),
    (streams.stream_cleanse_registrations, streams.STREAM_CLEANSE_REGISTRATIONS_SQL),
    (streams.stream_bill_line_upsert, streams.STREAM_BILL_LINE_UPSERT_SQL),
    (results.type_results, results.TYPE_RESULTS_SQL),
    (results.cleanse_lab_results, results.CLEANSE_LAB_RESULTS_SQL),
    (results.extend_biomarker_catalog, results.EXTEND_BIOMARKER_CATALOG_SQL),
    (billing.cleanse_bill_lines, billing.CLEANSE_BILL_LINES_SQL),
    (facts.summarize_result_types, facts.SUMMARIZE_RESULT_TYPES_SQL),
]


@pytest.mark.parametrize("subset", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, data_dir, subset, job, sql):
    folder = os.path.join(data_dir, subset)
    assert_same_bag(job(spark, folder), folder, sql)
