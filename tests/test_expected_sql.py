"""Every job against its expected-result SQL in DuckDB, over whole tables: a regular set and one
with nulls, repeated rows and repeated keys."""

import pytest

from storefront import jobs
from storefront.operators import accounts, baskets, carts, catalog, ledger, quality, recommendations, search
from storefront.plans import checkout, registration
from storefront.sources import requests as request_checks
from storefront.sources import tables
from tests.oracle import assert_same


def _text(value):
    return "'" + value.replace("'", "''") + "'"


SEARCH_SQL = search.SEARCH_TRACKS_SQL.format(q="q", q_literal=_text(jobs.DEFAULT_QUERY))

CASES = [
    ("catalog_enriched", jobs.catalog_enriched, catalog.CATALOG_ENRICHED_SQL),
    ("catalog_inner", jobs.catalog_inner, catalog.CATALOG_INNER_SQL),
    (
        "catalog_page",
        jobs.catalog_page,
        catalog.CATALOG_PAGE_SQL.format(enriched=catalog.CATALOG_ENRICHED_SQL, limit=50, offset=0),
    ),
    ("tracks_page", jobs.tracks_page, catalog.TRACKS_PAGE_SQL.format(limit=50, skip=0)),
    ("track_by_id", jobs.track_by_id, catalog.TRACK_BY_ID_SQL.format(track_id=jobs.DEFAULT_TRACK_ID)),
    (
        "tracks_in",
        jobs.tracks_in,
        catalog.TRACKS_IN_SQL.format(ids=", ".join(str(i) for i in jobs.DEFAULT_TRACK_IDS if i is not None)),
    ),
    ("customers_list", jobs.customers_list, catalog.CUSTOMERS_LIST_SQL),
    ("customer_by_id", jobs.customer_by_id, catalog.CUSTOMER_BY_ID_SQL.format(customer_id=1)),
    ("search_tracks", jobs.search_tracks, SEARCH_SQL),
    ("search_or_browse", jobs.search_or_browse, search.SEARCH_OR_BROWSE_SQL.format(search=SEARCH_SQL)),
    ("search_batch", jobs.search_batch, search.SEARCH_BATCH_SQL),
    ("search_zero_results", jobs.search_zero_results, search.SEARCH_ZERO_RESULTS_SQL),
    ("search_terms_top", jobs.search_terms_top, search.SEARCH_TERMS_TOP_SQL),
    ("basket_priced_set", jobs.basket_priced_set, baskets.BASKET_PRICED_SET_SQL),
    ("basket_priced_bag", jobs.basket_priced_bag, baskets.BASKET_PRICED_BAG_SQL),
    ("basket_total", jobs.basket_total, baskets.BASKET_TOTAL_SQL),
    ("basket_total_lenient", jobs.basket_total_lenient, baskets.BASKET_TOTAL_LENIENT_SQL),
    ("receipt_tracks", jobs.receipt_tracks, baskets.RECEIPT_TRACKS_SQL),
    ("requests_by_customer", jobs.requests_by_customer, baskets.REQUESTS_BY_CUSTOMER_SQL),
    ("checkout_guard", jobs.checkout_guard, baskets.CHECKOUT_GUARD_SQL),
    ("checkout_strict", jobs.checkout_strict, checkout.CHECKOUT_STRICT_SQL),
    ("checkout_lenient", jobs.checkout_lenient, checkout.CHECKOUT_LENIENT_SQL),
    ("checkout_strict_lines", jobs.checkout_strict_lines, checkout.CHECKOUT_STRICT_LINES_SQL),
    ("checkout_lenient_lines", jobs.checkout_lenient_lines, checkout.CHECKOUT_LENIENT_LINES_SQL),
    ("checkout_receipts", jobs.checkout_receipts, checkout.CHECKOUT_RECEIPTS_SQL),
    ("checkout_mode_diff", jobs.checkout_mode_diff, checkout.CHECKOUT_MODE_DIFF_SQL),
    ("assign_ids", jobs.assign_ids, checkout.ASSIGN_IDS_SQL),
    ("ledger_append", jobs.ledger_append, checkout.LEDGER_APPEND_SQL),
    ("purchase_request_validate", jobs.purchase_request_validate, request_checks.PURCHASE_REQUEST_VALIDATE_SQL),
    ("email_validate", jobs.email_validate, accounts.EMAIL_VALIDATE_SQL),
    ("password_policy", jobs.password_policy, accounts.PASSWORD_POLICY_SQL),
    ("signups_new", jobs.signups_new, accounts.SIGNUPS_NEW_SQL),
    ("signup_first_wins", jobs.signup_first_wins, accounts.SIGNUP_FIRST_WINS_SQL),
    ("user_profile", jobs.user_profile, accounts.USER_PROFILE_SQL.format(email=jobs.DEFAULT_EMAIL)),
    ("admin_users", jobs.admin_users, accounts.ADMIN_USERS_SQL),
    ("login_resolve", jobs.login_resolve, accounts.LOGIN_RESOLVE_SQL),
    ("access_audit", jobs.access_audit, accounts.ACCESS_AUDIT_SQL),
    ("register_public", jobs.register_public, registration.REGISTER_PUBLIC_SQL),
    ("register_admin", jobs.register_admin, registration.REGISTER_ADMIN_SQL),
    ("users_append", jobs.users_append, registration.USERS_APPEND_SQL),
    ("cart_segments", jobs.cart_segments, carts.CART_SEGMENTS_SQL),
    ("cart_contents", jobs.cart_contents, carts.CART_CONTENTS_SQL),
    ("cart_size", jobs.cart_size, carts.CART_SIZE_SQL),
    ("cart_checkout_baskets", jobs.cart_checkout_baskets, carts.CART_CHECKOUT_BASKETS_SQL),
    ("popular_tracks_approx", jobs.popular_tracks_approx, carts.POPULAR_TRACKS_SQL),
    ("invoice_detail", jobs.invoice_detail, ledger.INVOICE_DETAIL_SQL),
    ("artist_albums", jobs.artist_albums, ledger.ARTIST_ALBUMS_SQL),
    ("album_tracks", jobs.album_tracks, ledger.ALBUM_TRACKS_SQL),
    ("customer_invoices", jobs.customer_invoices, ledger.CUSTOMER_INVOICES_SQL),
    ("invoice_lines_nested", jobs.invoice_lines_nested, ledger.INVOICE_LINES_NESTED_SQL),
    ("customer_spend", jobs.customer_spend, ledger.CUSTOMER_SPEND_SQL),
    ("track_sales", jobs.track_sales, ledger.TRACK_SALES_SQL),
    ("sales_by_genre_month", jobs.sales_by_genre_month, ledger.SALES_BY_GENRE_MONTH_SQL),
    ("top_tracks", jobs.top_tracks, ledger.TOP_TRACKS_SQL),
    ("distinct_buyers_approx", jobs.distinct_buyers_approx, ledger.DISTINCT_BUYERS_EXACT_SQL),
    ("customer_retention", jobs.customer_retention, ledger.CUSTOMER_RETENTION_SQL),
    ("abandoned_carts", jobs.abandoned_carts, carts.ABANDONED_CARTS_SQL),
    ("search_click_through", jobs.search_click_through, search.SEARCH_CLICK_THROUGH_SQL),
    ("login_lockouts", jobs.login_lockouts, accounts.LOGIN_LOCKOUTS_SQL),
    ("tracks_bought_together", jobs.tracks_bought_together, recommendations.TRACKS_BOUGHT_TOGETHER_SQL),
    ("customer_recommendations", jobs.customer_recommendations, recommendations.CUSTOMER_RECOMMENDATIONS_SQL),
    (
        "recommendation_backtest",
        jobs.recommendation_backtest,
        recommendations.RECOMMENDATION_BACKTEST_SQL.format(cutoff=jobs.DEFAULT_CUTOFF),
    ),
    ("column_violations", jobs.column_violations, quality.COLUMN_VIOLATIONS_SQL),
    ("orphan_keys", jobs.orphan_keys, quality.ORPHAN_KEYS_SQL),
    ("duplicate_keys", jobs.duplicate_keys, quality.DUPLICATE_KEYS_SQL),
    ("shape_violations", jobs.shape_violations, quality.SHAPE_VIOLATIONS_SQL),
    ("invoice_total_mismatch", jobs.invoice_total_mismatch, quality.INVOICE_TOTAL_MISMATCH_SQL),
    ("quality_report", jobs.quality_report, quality.QUALITY_REPORT_SQL),
    ("typed_load", jobs.typed_load, tables.TYPED_LOAD_SQL),
    ("checkout_stream", jobs.checkout_stream, checkout.CHECKOUT_STRICT_SQL),
    ("signup_stream", jobs.signup_stream, registration.SIGNUP_OUTCOMES_SQL),
    ("access_audit_stream", jobs.access_audit_stream, accounts.ACCESS_AUDIT_SQL),
    ("cart_stream", jobs.cart_stream, carts.CART_CONTENTS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_regular_tables(spark, sf001, name, job, sql):
    assert_same(job(spark, sf001), sql, sf001)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_odd_tables(spark, odd, name, job, sql):
    assert_same(job(spark, odd), sql, odd)
