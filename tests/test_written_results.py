"""Jobs that must store something: what they wrote is read back, and a repeated batch adds nothing."""

import json

from storefront import jobs
from storefront.sinks.accounts import AccountStore
from storefront.sinks.ledger import LedgerStore
from storefront.sources.tables import ShopTables


def test_checkout_appends_invoices_lines_and_rejects_once(spark, odd, scratch):
    results = jobs.checkout_strict(spark, odd, scratch)
    t = ShopTables(spark, odd)
    ledger = LedgerStore(spark, scratch, t.invoice, t.invoice_line)
    by_status = {r["status"]: r["count"] for r in results.groupBy("status").count().collect()}
    assert ledger.rejects().where("reason IS NOT NULL").count() == by_status["rejected"]
    assert ledger.invoices().count() == t.invoice.count() + by_status["invoiced"]
    billed = results.selectExpr("sum(line_count)").first()[0]
    assert ledger.invoice_lines().count() == t.invoice_line.count() + billed
    assert jobs.checkout_strict(spark, odd, scratch).count() == sum(by_status.values())
    assert ledger.batches.committed() == [0]


def test_both_routes_of_registration_share_a_store(spark, odd, scratch):
    t = ShopTables(spark, odd)
    public = jobs.register_public(spark, odd, scratch)
    created = public.where("status = 'created'").count()
    assert public.count() == t.signup.where("actor_email IS NULL").select("request_id").distinct().count()
    store = AccountStore(spark, scratch, t.account)
    assert store.accounts().count() == t.account.count() + created
    jobs.register_admin(spark, odd, scratch, batch_id=1)
    assert store.results().count() == t.signup.select("request_id").distinct().count()
    new = store.accounts().where("request_id IS NOT NULL")
    assert new.count() == new.select("email").distinct().count() == new.select("user_id").distinct().count()


def test_files_hold_what_the_jobs_return(spark, odd, scratch):
    receipts = jobs.receipts_json(spark, odd, f"{scratch}/receipts").collect()
    written = [json.loads(r["value"]) for r in spark.read.text(f"{scratch}/receipts").collect()]
    assert sorted(o["invoice_id"] for o in written) == sorted(r["invoice_id"] for r in receipts) and receipts
    judged = jobs.purchase_request_validate(spark, odd, f"{scratch}/requests")
    quarantined = spark.read.parquet(f"{scratch}/requests/quarantine")
    assert quarantined.count() == judged.where("NOT valid").count() > 0
    report = jobs.quality_report(spark, odd, f"{scratch}/report")
    assert report.count() == spark.read.parquet(f"{scratch}/report").count() > 0
