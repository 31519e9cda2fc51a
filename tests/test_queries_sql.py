"""Every job with an SQL statement of its result returns the same multiset of rows as that SQL.

Run at sf0.01 and on the small table copy holding NULLs, repeats and repeated
keys.  On that copy the satellite sources hold conflicting rows, so the
satellite loads must fail instead.
"""

import pytest

from sparkvault.jobs import analytics, checks, dimensions, graph, history, loads, manifests, partners, providers, repair, sketches, streaming
from tests.compare import assert_same_rows, duckdb_views

CASES = [
    (loads.merchant_hub_load, loads.NEW_MERCHANT_HUB_SQL),
    (loads.account_hub_load, loads.NEW_ACCOUNT_HUB_SQL),
    (loads.transaction_hub_first_load, loads.FIRST_TRANSACTION_HUB_SQL),
    (loads.transaction_link_load, loads.NEW_TRANSACTION_LINK_SQL),
    (loads.merchant_same_as_load, loads.NEW_MERCHANT_SAME_AS_SQL),
    (loads.aligned_insert, loads.ALIGNED_MERCHANTS_SQL),
    (loads.link_deletion_report, loads.DELETED_LINKS_SQL),
    (manifests.hub_manifest_load, manifests.HUB_MANIFEST_COUNTS_SQL),
    (manifests.link_manifest_load, manifests.LINK_MANIFEST_COUNTS_SQL),
    (manifests.manifest_validation, manifests.VAULT_MANIFEST_CHECKS_SQL),
    (checks.stage_hash_keys, checks.STAGED_MERCHANT_HASHES_SQL),
    (checks.checksum_verification, checks.WRONG_MERCHANT_CHECKSUMS_SQL),
    (checks.source_check, checks.SOURCE_PROFILES_SQL),
    (checks.quarantine_bad_stage_rows, checks.QUARANTINE_REASONS_SQL),
    (checks.duplicate_stage_rows, checks.REPEATED_STAGE_KEYS_SQL),
    (checks.hub_duplicate_keys, checks.REPEATED_HUB_KEYS_SQL),
    (checks.multiple_current_rows, checks.SEVERAL_CURRENT_VERSIONS_SQL),
    (checks.orphan_link_keys, checks.LINKS_WITHOUT_PARENT_SQL),
    (checks.satellite_orphan_keys, checks.SATELLITE_KEYS_WITHOUT_HUB_SQL),
    (checks.stage_target_reconciliation, checks.STAGE_TARGET_OVERLAP_SQL),
    (checks.contact_member_changes, checks.CONTACT_SLOT_CHANGES_SQL),
    (history.current_rows, history.LIVE_MERCHANT_VERSIONS_SQL),
    (history.merchant_current_view, history.MERCHANT_CURRENT_VIEW_SQL),
    (history.account_contact_current_set, history.CONTACT_SETS_SQL),
    (history.merchant_point_in_time, history.MERCHANT_VERSION_AS_OF_SQL),
    (history.satellite_effectivity_ranges, history.EFFECTIVITY_RANGES_SQL),
    (history.satellite_version_numbers, history.LINK_VERSION_NUMBERS_SQL),
    (history.transaction_bridge, history.TRANSACTION_BRIDGE_SQL),
    (history.link_as_of_snapshot, history.LINK_SNAPSHOT_AS_OF_SQL),
    (history.hub_first_seen, history.HUB_FIRST_SEEN_SQL),
    (history.multi_system_keys, history.MULTI_SYSTEM_ACCOUNTS_SQL),
    (history.redundant_satellite_versions, history.REDUNDANT_VERSIONS_SQL),
    (history.hub_system_counts, history.HUB_SYSTEM_COUNTS_SQL),
    (history.vault_table_profile, history.VAULT_TABLE_PROFILE_SQL),
    (history.satellite_daily_change_counts, history.SATELLITE_DAILY_LOADS_SQL),
    (analytics.merchant_daily_volume, analytics.MERCHANT_DAILY_VOLUME_SQL),
    (analytics.top_merchants_by_amount, analytics.TOP_MERCHANTS_SQL),
    (analytics.account_monthly_spend, analytics.ACCOUNT_MONTHLY_SPEND_SQL),
    (analytics.late_arriving_transactions, analytics.LATE_TRANSACTIONS_SQL),
    (analytics.dispute_rate_by_merchant, analytics.DISPUTE_RATES_SQL),
    (analytics.currency_status_totals, analytics.LIVE_CURRENCY_STATUS_TOTALS_SQL),
    (analytics.spend_anomaly_scores, analytics.SPEND_Z_SCORES_SQL),
    (sketches.approx_heavy_merchants, sketches.HEAVY_MERCHANT_SHARES_SQL),
    (graph.same_as_closure, graph.MERCHANT_GROUPS_SQL),
    (graph.master_merchant_rollup, graph.MERCHANT_GROUP_VOLUME_SQL),
    (graph.account_merchant_components, graph.ACCOUNT_MERCHANT_COMPONENTS_SQL),
    (dimensions.account_dimension_history, dimensions.ACCOUNT_HISTORY_SQL),
    (dimensions.transaction_fact_load, dimensions.TRANSACTION_FACTS_SQL),
    (partners.partner_merchant_resolution, partners.PARTNER_MERCHANTS_SQL),
    (providers.merchant_tariff_history, providers.MERCHANT_TARIFFS_SQL),
    (repair.satellite_history_repair, repair.REPAIRED_VERSIONS_SQL),
    (streaming.streaming_hourly_volume, streaming.HOURLY_VOLUME_SQL),
    (streaming.streaming_account_sessions, streaming.ACCOUNT_SESSIONS_SQL),
    (streaming.streaming_early_links, streaming.EARLY_LINKS_SQL),
]

# Satellite loads: equal to their SQL where sources agree, failing where they conflict.
SATELLITE_CASES = [
    (loads.merchant_satellite_load, loads.NEW_MERCHANT_SAT_SQL),
    (loads.account_contact_satellite_load, loads.NEW_CONTACT_SAT_SQL),
    (loads.transaction_link_satellite_load, loads.NEW_LINK_SAT_SQL),
    (loads.satellite_bucket_load, loads.CHANGED_LINK_SAT_SQL),
    (loads.load_audit, loads.LINK_SAT_LOAD_COUNTS_SQL),
    (loads.satellite_change_set, loads.MERCHANT_SAT_CHANGE_SET_SQL),
    (loads.typed_table_load, loads.MERCHANT_SAT_LOAD_COUNTS_SQL),
    (manifests.satellite_manifest_load, manifests.SATELLITE_MANIFEST_COUNTS_SQL),
    (manifests.vault_manifest_load, manifests.VAULT_MANIFEST_COUNTS_SQL),
    (manifests.restart_after_stop, manifests.VAULT_TABLE_SIZES_AFTER_LOAD_SQL),
]


def _id(case):
    return case[0].__name__


@pytest.fixture(scope="module")
def duck_odd(odd_dir):
    return duckdb_views(odd_dir)


@pytest.mark.parametrize("job,sql", CASES + SATELLITE_CASES, ids=[_id(c) for c in CASES + SATELLITE_CASES])
def test_matches_sql_at_sf001(spark, sf001, duck_sf001, job, sql):
    assert_same_rows(job(spark, sf001), duck_sf001, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[_id(c) for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, duck_odd, job, sql):
    assert_same_rows(job(spark, odd_dir), duck_odd, sql)


@pytest.mark.parametrize("job,sql", SATELLITE_CASES, ids=[_id(c) for c in SATELLITE_CASES])
def test_conflicting_sources_fail_on_odd_rows(spark, odd_dir, job, sql):
    with pytest.raises(Exception, match="several source rows|load\\(s\\) failed"):
        job(spark, odd_dir).collect()


def test_change_sets_of_the_whole_vault(spark, sf001, duck_sf001, odd_dir):
    assert_same_rows(manifests.load_change_set_merge(spark, sf001), duck_sf001, manifests.VAULT_CHANGE_SETS_SQL)
    with pytest.warns(UserWarning, match="several source rows"):
        left = manifests.load_change_set_merge(spark, odd_dir)
    assert "merchant_hub" in {r.target_table for r in left.select("target_table").distinct().collect()}
