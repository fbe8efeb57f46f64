"""CRM, HR and people-linking rules on hand-made rows (all values made up)."""

from datetime import date, datetime

from silverline.plans.crm import crm_owner_xref, gold_deals, silver_contacts, silver_deals, unmapped_deal_owners
from silverline.plans.hr import enrich_staff, silver_hr_staff
from silverline.plans.staff import bronze_users, dim_staff, staff_golden_record
from tests.rows import user, users_df

AS_OF = datetime(2025, 1, 1)
T0 = datetime(2024, 1, 1, 6)


def staff_of(spark):
    rows = []
    user(rows, T0, "r1", "a", mail="ann@example.com", department="Sales")
    user(rows, T0, "r2", "b", mail="bob@example.com", mobilePhone=None)
    return staff_golden_record(bronze_users(users_df(spark, rows)), AS_OF)


def test_deals_keep_unknown_owners_and_parse_amounts(spark):
    staff = staff_of(spark)
    owners = spark.createDataFrame([(1, " ANN@example.com "), (2, "gone@example.com")], "hubspot_owner_id long, email string")
    xref = crm_owner_xref(owners, staff)
    assert [(r["source_user_id"], r["source_system"]) for r in xref.collect()] == [("1", "hubspot")]
    deals = spark.createDataFrame([
        (10, "d", "1,234", "won", "2024-05-01T10:00:00.000Z", 1, datetime(2024, 5, 1)),
        (10, "d", " 12.5 ", "won", "2024-05-01T10:00:00.000Z", 1, datetime(2024, 5, 2)),
        (11, "e", "", "lost", None, 2, datetime(2024, 5, 2)),
        (12, "f", "7", "open", None, None, datetime(2024, 5, 2)),
    ], "deal_id long, deal_name string, amount string, stage string, close_date string, hubspot_owner_id long, "
       "_airbyte_extracted_at timestamp")
    silver = {r["deal_id"]: r for r in silver_deals(deals, xref, AS_OF).collect()}
    assert float(silver[10]["amount"]) == 12.5 and silver[10]["owner_mapped"] is True
    assert silver[11]["amount"] is None and silver[11]["owner_staff_id"] is None
    assert silver[12]["owner_mapped"] is False and "email" not in silver_deals(deals, xref, AS_OF).columns
    gold = {r["deal_id"]: r for r in gold_deals(silver_deals(deals, xref, AS_OF), dim_staff(staff)).collect()}
    assert gold[10]["deal_owner_department"] == "Sales" and gold[11]["deal_owner_name"] is None
    assert [(r["hubspot_owner_id"], r["deals"]) for r in unmapped_deal_owners(silver_deals(deals, xref, AS_OF)).collect()] == [(2, 1)]


def test_contacts_latest_version_text_as_given(spark):
    raw = spark.createDataFrame([
        ("x1", datetime(2024, 1, 1), '{"Id": "C1", "Email": " A@X.com ", "CreatedDate": "2023-06-01T09:42:45.000+0000"}'),
        ("x2", datetime(2024, 1, 2), '{"Id": "C1", "Email": "new@x.com", "LastModifiedDate": "2024-01-02T00:00:00.000+0000"}'),
        ("x2", datetime(2024, 1, 2), '{"Id": "C1", "Email": "new@x.com", "LastModifiedDate": "2024-01-02T00:00:00.000+0000"}'),
    ], "_airbyte_raw_id string, _airbyte_extracted_at timestamp, _airbyte_data string")
    out = silver_contacts(raw, AS_OF).collect()
    assert [(r["contact_id"], r["email"], r["created_at"], str(r["updated_at"])) for r in out] == \
        [("C1", "new@x.com", None, "2024-01-02 00:00:00")]
    stored = silver_contacts(raw.limit(1), AS_OF)
    replaced = silver_contacts(raw, AS_OF, existing=stored).collect()
    assert [r["email"] for r in replaced] == ["new@x.com"]


def test_hr_survivorship(spark):
    staff = staff_of(spark)
    hr = spark.createDataFrame([
        ("E1", "Ann@Example.com ", "2020-02-30", "Director", None, "555", datetime(2024, 3, 1)),
        ("E1", "ann@example.com", "2020-02-01", "Manager", "HR", None, datetime(2024, 2, 1)),
        ("E9", None, "2021-01-01", "Ghost", "X", "1", datetime(2024, 3, 1)),
        ("E2", "bob@example.com", "2019-05-06", None, None, "777", datetime(2024, 3, 1)),
    ], "erp_employee_id string, email string, hire_date string, job_title string, department string, phone string, "
       "_extracted_at timestamp")
    silver = {r["erp_employee_id"]: r for r in silver_hr_staff(hr).collect()}
    assert (silver["E1"]["email"], silver["E1"]["hire_date"], silver["E1"]["job_title"]) == ("ann@example.com", None, "Director")
    out = {r["ms_graph_id"]: r for r in enrich_staff(staff, silver_hr_staff(hr)).collect()}
    assert (out["a"]["job_title"], out["a"]["department"], out["a"]["erp_employee_id"], out["a"]["hr_matched"]) == \
        ("Director", "Sales", "E1", True)
    assert (out["b"]["phone"], out["b"]["hire_date"], out["b"]["job_title"]) == ("777", date(2019, 5, 6), "Engineer")
