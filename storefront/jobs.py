"""Runnable jobs: each takes a SparkSession and the folder holding the shop's
Parquet tables and returns the job's result as a lazy DataFrame.

Parameters of lookup jobs (a search text, an id, a page) have defaults here and
can be passed by keyword.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from storefront.operators import (
    accounts,
    baskets,
    carts,
    catalog,
    corrections,
    ledger,
    quality,
    recommendations,
    search,
)
from storefront.plans import api_calls, checkout, registration
from storefront.sinks.accounts import AccountStore
from storefront.sinks.ledger import LedgerStore
from storefront.session import materialize, new_stage_folder
from storefront.sources import api_calls as call_bodies
from storefront.sources import requests as request_checks
from storefront.sources.tables import ShopTables, typed_load as load_typed
from storefront.streaming import audit, runner
from storefront.streaming import carts as cart_streams
from storefront.streaming import checkout as checkout_streams
from storefront.streaming import signups as signup_streams

# Defaults of the parameterised lookups.
DEFAULT_QUERY = "dri"
DEFAULT_EMAIL = "ulcro1@post.example"
DEFAULT_TRACK_ID = 1
DEFAULT_CUSTOMER_ID = 1
DEFAULT_CUTOFF = "2025-07-01 00:00:00"
DEFAULT_TRACK_IDS: tuple[int | None, ...] = (1, 2, 2, 3, None, -5)


def _catalog_inner(t: ShopTables) -> DataFrame:
    return catalog.catalog_inner(t.track, t.album, t.artist, t.genre)


# ---- catalog -------------------------------------------------------------


def catalog_enriched(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = ShopTables(spark, tables_dir)
    return catalog.catalog_enriched(t.track, t.album, t.artist, t.genre)


def catalog_inner(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _catalog_inner(ShopTables(spark, tables_dir))


def catalog_page(spark: SparkSession, tables_dir: str, limit: int = 50, offset: int = 0) -> DataFrame:
    t = ShopTables(spark, tables_dir)
    return catalog.catalog_page(t.track, t.album, t.artist, t.genre, limit=limit, offset=offset)


def tracks_page(spark: SparkSession, tables_dir: str, skip: int = 0, limit: int = 50) -> DataFrame:
    return catalog.tracks_page(ShopTables(spark, tables_dir).track, skip=skip, limit=limit)


def track_by_id(spark: SparkSession, tables_dir: str, track_id: int = DEFAULT_TRACK_ID) -> DataFrame:
    return catalog.track_by_id(ShopTables(spark, tables_dir).track, track_id)


def tracks_in(
    spark: SparkSession, tables_dir: str, ids: Sequence[int | None] = DEFAULT_TRACK_IDS
) -> DataFrame:
    return catalog.tracks_in(ShopTables(spark, tables_dir).track, ids)


def customers_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.customers_list(ShopTables(spark, tables_dir).shopper)


def customer_by_id(
    spark: SparkSession, tables_dir: str, customer_id: int = DEFAULT_CUSTOMER_ID
) -> DataFrame:
    return catalog.customer_by_id(ShopTables(spark, tables_dir).shopper, customer_id)


# ---- search --------------------------------------------------------------


def search_tracks(spark: SparkSession, tables_dir: str, query: str = DEFAULT_QUERY) -> DataFrame:
    return search.search_tracks(_catalog_inner(ShopTables(spark, tables_dir)), query)


def search_or_browse(spark: SparkSession, tables_dir: str, query: str = DEFAULT_QUERY) -> DataFrame:
    t = ShopTables(spark, tables_dir)
    return search.search_or_browse(t.track, t.album, t.artist, t.genre, _catalog_inner(t), query)


def search_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = ShopTables(spark, tables_dir)
    return search.search_batch(_catalog_inner(t), search.typed_searches(t.shop_event))


def search_zero_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = ShopTables(spark, tables_dir)
    return search.search_zero_results(_catalog_inner(t), t.shop_event)


def search_terms_top(spark: SparkSession, tables_dir: str) -> DataFrame:
    return search.search_terms_top(ShopTables(spark, tables_dir).shop_event)


def search_click_through(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = ShopTables(spark, tables_dir)
    return search.search_click_through(_catalog_inner(t), t.shop_event)


def search_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = ShopTables(spark, tables_dir)
    return corrections.search_corrections(_catalog_inner(t), t.shop_event)


# ---- baskets -------------------------------------------------------------


def basket_priced_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = ShopTables(spark, tables_dir)
    return baskets.basket_priced_set(t.purchase_request, t.track)


def basket_priced_bag(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = ShopTables(spark, tables_dir)
    return baskets.basket_priced_bag(t.purchase_request, t.track)


def basket_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = ShopTables(spark, tables_dir)
    return baskets.basket_total(t.purchase_request, t.track)


def basket_total_lenient(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = ShopTables(spark, tables_dir)
    return baskets.basket_total_lenient(t.purchase_request, t.track)


def receipt_tracks(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = ShopTables(spark, tables_dir)
    return baskets.receipt_tracks(t.purchase_request, t.track)


def requests_by_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = ShopTables(spark, tables_dir)
    return baskets.requests_by_customer(t.purchase_request, t.shopper)


def checkout_guard(spark: SparkSession, tables_dir: str) -> DataFrame:
    return baskets.checkout_guard(ShopTables(spark, tables_dir).purchase_request)


# ---- checkout ------------------------------------------------------------


def _checkout(spark: SparkSession, tables_dir: str, mode: str) -> checkout.CheckoutBatch:
    t = ShopTables(spark, tables_dir)
    return checkout.run_checkout(t.purchase_request, t.shopper, t.track, t.invoice, t.invoice_line, mode)


def _billed(spark: SparkSession, tables_dir: str, mode: str, ledger_root: str | None, batch_id: int) -> DataFrame:
    t = ShopTables(spark, tables_dir)
    store = LedgerStore(spark, ledger_root or new_stage_folder(spark, f"ledger-{mode}"), t.invoice, t.invoice_line)
    store.commit_checkout(t.purchase_request, t.shopper, t.track, batch_id, mode)
    return store.results()


def checkout_strict(
    spark: SparkSession, tables_dir: str, ledger_root: str | None = None, batch_id: int = 0
) -> DataFrame:
    """Bill every purchase request under the strict rules and return the outcome of each.

    Invoices, their lines and the rejects are appended to the ledger at ledger_root as one batch;
    a batch_id that is there already adds nothing. Without ledger_root, the ledger lasts as long
    as the process. The same holds for the lenient checkout.
    """
    return _billed(spark, tables_dir, checkout.STRICT, ledger_root, batch_id)


def checkout_lenient(
    spark: SparkSession, tables_dir: str, ledger_root: str | None = None, batch_id: int = 0
) -> DataFrame:
    return _billed(spark, tables_dir, checkout.LENIENT, ledger_root, batch_id)


def checkout_strict_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _checkout(spark, tables_dir, checkout.STRICT).lines


def checkout_lenient_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _checkout(spark, tables_dir, checkout.LENIENT).lines


def checkout_receipts(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = ShopTables(spark, tables_dir)
    batch = checkout.run_checkout(t.purchase_request, t.shopper, t.track, t.invoice, None, checkout.STRICT)
    return checkout.receipts(batch, t.shopper, t.track)


def receipts_json(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the receipts as JSON-lines files to out_dir and return the objects as written."""
    out_dir = out_dir or new_stage_folder(spark, "receipts-json")
    checkout.write_receipts_json(checkout_receipts(spark, tables_dir), out_dir)
    return checkout.read_receipts_json(spark, out_dir)


def checkout_mode_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = ShopTables(spark, tables_dir)
    return checkout.checkout_mode_diff(t.purchase_request, t.shopper, t.track)


def assign_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = ShopTables(spark, tables_dir)
    return checkout.assign_invoice_ids(t.purchase_request, t.invoice)


def ledger_append(spark: SparkSession, tables_dir: str, ledger_root: str | None = None) -> DataFrame:
    """Commit one strict checkout batch of every purchase request to a ledger store and
    return the ledger: stored invoices plus the batch's new ones. A fresh store is
    made under the checkpoint folder unless ledger_root names one."""
    t = ShopTables(spark, tables_dir)
    root = ledger_root or runner.new_run_folder(spark, "ledger")
    store = LedgerStore(spark, root, t.invoice, t.invoice_line)
    store.commit_checkout(t.purchase_request, t.shopper, t.track, store.batches.next_batch_id())
    return store.invoices()


# ---- accounts ------------------------------------------------------------


def email_validate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return accounts.email_validate(ShopTables(spark, tables_dir).signup)


def password_policy(spark: SparkSession, tables_dir: str) -> DataFrame:
    return accounts.password_policy(ShopTables(spark, tables_dir).signup)


def signups_new(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = ShopTables(spark, tables_dir)
    return accounts.signups_new(t.signup, t.account)


def signup_first_wins(spark: SparkSession, tables_dir: str) -> DataFrame:
    return accounts.signup_first_wins(ShopTables(spark, tables_dir).signup)


def user_profile(spark: SparkSession, tables_dir: str, email: str | None = DEFAULT_EMAIL) -> DataFrame:
    """Email and role of the account with exactly this address; no row for null."""
    return accounts.user_profile(ShopTables(spark, tables_dir).account, email)


def admin_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return accounts.admin_users(ShopTables(spark, tables_dir).account)


def login_resolve(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = ShopTables(spark, tables_dir)
    return accounts.login_resolve(t.auth_log, t.account)


def login_lockouts(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = ShopTables(spark, tables_dir)
    return accounts.login_lockouts(t.auth_log, t.account)


def access_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = ShopTables(spark, tables_dir)
    return accounts.access_audit(t.auth_log, t.account)


def _registered(spark: SparkSession, tables_dir: str, route: str, accounts_root: str | None, batch_id: int) -> DataFrame:
    t = ShopTables(spark, tables_dir)
    store = AccountStore(spark, accounts_root or new_stage_folder(spark, f"accounts-{route}"), t.account)
    store.commit_signups(t.signup, batch_id, route)
    return store.results()


def register_public(
    spark: SparkSession, tables_dir: str, accounts_root: str | None = None, batch_id: int = 0
) -> DataFrame:
    """Append the accounts that public sign-ups create, and the rejects with their reason, to the
    store at accounts_root as one batch, and return the outcome of each sign-up.

    Without accounts_root, the store lasts as long as the process. The same holds for the
    sign-ups that administrators make.
    """
    return _registered(spark, tables_dir, registration.PUBLIC, accounts_root, batch_id)


def register_admin(
    spark: SparkSession, tables_dir: str, accounts_root: str | None = None, batch_id: int = 0
) -> DataFrame:
    return _registered(spark, tables_dir, registration.ADMIN, accounts_root, batch_id)


def users_append(spark: SparkSession, tables_dir: str, accounts_root: str | None = None) -> DataFrame:
    """Commit all sign-ups as one batch to an account store and return the account
    table after it: stored rows plus the created ones."""
    t = ShopTables(spark, tables_dir)
    root = accounts_root or runner.new_run_folder(spark, "accounts")
    store = AccountStore(spark, root, t.account)
    store.commit_signups(t.signup, store.batches.next_batch_id())
    return store.accounts()


# ---- carts ---------------------------------------------------------------


def cart_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return carts.cart_segments(ShopTables(spark, tables_dir).shop_event)


def cart_contents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return carts.cart_contents(ShopTables(spark, tables_dir).shop_event)


def cart_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    return carts.cart_size(ShopTables(spark, tables_dir).shop_event)


def abandoned_carts(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = ShopTables(spark, tables_dir)
    return carts.abandoned_carts(t.shop_event, t.track)


def cart_checkout_baskets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return carts.cart_checkout_baskets(ShopTables(spark, tables_dir).shop_event)


def popular_tracks_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return carts.popular_tracks(ShopTables(spark, tables_dir).shop_event)


# ---- ledger --------------------------------------------------------------


def invoice_detail(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = ShopTables(spark, tables_dir)
    return ledger.invoice_detail(t.invoice_line, t.invoice, t.shopper, t.track)


def artist_albums(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = ShopTables(spark, tables_dir)
    return ledger.artist_albums(t.artist, t.album)


def album_tracks(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = ShopTables(spark, tables_dir)
    return ledger.album_tracks(t.album, t.track)


def customer_invoices(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = ShopTables(spark, tables_dir)
    return ledger.customer_invoices(t.shopper, t.invoice)


def invoice_lines_nested(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = ShopTables(spark, tables_dir)
    return ledger.invoice_lines_nested(t.invoice, t.invoice_line)


def customer_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = ShopTables(spark, tables_dir)
    return ledger.customer_spend(t.shopper, t.invoice)


def customer_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = ShopTables(spark, tables_dir)
    return ledger.customer_retention(t.shopper, t.invoice)


def track_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = ShopTables(spark, tables_dir)
    return ledger.track_sales(t.invoice_line, t.track, t.album, t.artist, t.genre)


def sales_by_genre_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = ShopTables(spark, tables_dir)
    return ledger.sales_by_genre_month(t.invoice_line, t.invoice, t.track, t.genre)


def top_tracks(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = ShopTables(spark, tables_dir)
    return ledger.top_tracks(t.invoice_line, t.track)


def distinct_buyers_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = ShopTables(spark, tables_dir)
    return ledger.distinct_buyers_approx(t.invoice_line, t.invoice)


def invoice_total_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ledger.invoice_total_quantiles(ShopTables(spark, tables_dir).invoice)


# ---- recommendations ----------------------------------------------------


def tracks_bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = ShopTables(spark, tables_dir)
    return recommendations.tracks_bought_together(t.invoice, t.invoice_line, t.track)


def customer_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = ShopTables(spark, tables_dir)
    return recommendations.customer_recommendations(t.shopper, t.invoice, t.invoice_line, t.track)


def recommendation_backtest(spark: SparkSession, tables_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    t = ShopTables(spark, tables_dir)
    return recommendations.recommendation_backtest(t.shopper, t.invoice, t.invoice_line, t.track, cutoff)


# ---- posted calls --------------------------------------------------------


def api_calls_typed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Types every posted call, and stores valid calls and quarantined ones as tables."""
    typed = materialize(call_bodies.type_calls(ShopTables(spark, tables_dir).api_call), "typed-calls")
    call_bodies.write_typed_calls(typed, new_stage_folder(spark, "typed-call-tables"))
    return typed.select("call_id", "route", "valid", "bad_fields", *call_bodies.TYPED)


def api_replies(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = ShopTables(spark, tables_dir)
    return api_calls.api_replies(t.api_call, t.shopper, t.track, t.account)


def double_billing(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = ShopTables(spark, tables_dir)
    return api_calls.double_billing(t.api_call, t.shopper, t.track)


def purchases_billed_once(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = ShopTables(spark, tables_dir)
    store = LedgerStore(spark, new_stage_folder(spark, "billed-once"), t.invoice, t.invoice_line)
    return api_calls.bill_once(t.api_call, t.shopper, t.track, store, batch_id=0)


# ---- quality -------------------------------------------------------------


def column_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.column_violations(ShopTables(spark, tables_dir).stored())


def orphan_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.orphan_keys(ShopTables(spark, tables_dir).stored())


def duplicate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.duplicate_keys(ShopTables(spark, tables_dir).stored())


def shape_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.shape_violations(ShopTables(spark, tables_dir).stored())


def invoice_total_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = ShopTables(spark, tables_dir)
    return quality.invoice_total_mismatch(t.invoice, t.invoice_line)


def quality_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the report as a table to out_dir and return it as written."""
    report = quality.quality_report(ShopTables(spark, tables_dir).stored())
    out_dir = out_dir or new_stage_folder(spark, "quality-report")
    quality.write_quality_report(report, out_dir)
    return spark.read.schema(report.schema).parquet(out_dir).select(report.columns)


# ---- sources -------------------------------------------------------------


def typed_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_typed(spark, tables_dir)


def purchase_request_validate(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store valid requests under out_dir/valid and malformed ones under out_dir/quarantine, and
    return the judgement of each."""
    requests = ShopTables(spark, tables_dir).purchase_request
    out_dir = out_dir or new_stage_folder(spark, "validated-requests")
    request_checks.write_split_requests(requests, f"{out_dir}/valid", f"{out_dir}/quarantine")
    return request_checks.purchase_request_validate(requests)


# ---- streams -------------------------------------------------------------
# Each stream reads its table's files from tables_dir as arriving files and
# keeps its checkpoint and output in a fresh folder under spark.checkpoint.dir.


def checkout_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = runner.new_run_folder(spark, "checkout-stream")
    return checkout_streams.checkout_stream(spark, tables_dir, tables_dir, f"{run}/ledger", f"{run}/checkpoint")


def signup_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = runner.new_run_folder(spark, "signup-stream")
    return signup_streams.signup_stream(spark, tables_dir, tables_dir, f"{run}/accounts", f"{run}/checkpoint")


def access_audit_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = runner.new_run_folder(spark, "access-audit-stream")
    account = ShopTables(spark, tables_dir).account
    return audit.access_audit_stream(spark, tables_dir, account, f"{run}/audit", f"{run}/checkpoint")


def cart_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = runner.new_run_folder(spark, "cart-stream")
    return cart_streams.cart_stream(spark, tables_dir, f"{run}/store", f"{run}/checkpoint")
