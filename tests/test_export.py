import os

from supporter_analytics.schemas import CONTACT_CHANGES
from supporter_analytics.sources.export import read_contact_export


def write_csv(path, header, lines):
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(",".join(header) + "\n")
        for line in lines:
            fh.write(line + "\n")


HEADER = ["changed_at", "Phone", "VanID", "DateCreated", "LastName", "changed_by_self", "FirstName",
          "PhoneOptInStatus"]


def test_reads_every_file_by_header(spark, tmp_path):
    # made-up export rows of invented contacts
    write_csv(tmp_path / "part-0.csv", HEADER, [
        '2021-08-20 12:16:23.11694,+1284,105,2021-08-20,Hargar ,false,Mivingwi,1.0',
        '2021-08-20T13:00:00,,106,,,true,"",2.0',
    ])
    write_csv(tmp_path / "part-1.csv", HEADER, ['2021-08-21 09:00:00, 555 ,107,08/14/2021,Lee,false,Sam,1.0'])
    df = read_contact_export(spark, str(tmp_path))
    assert df.schema == CONTACT_CHANGES
    rows = {r["VanID"]: r for r in df.collect()}
    assert set(rows) == {105, 106, 107}
    assert rows[105]["LastName"] == "Hargar " and rows[105]["PhoneOptInStatus"] == 1.0
    assert rows[106]["Phone"] is None and rows[106]["FirstName"] is None and rows[106]["changed_by_self"] is True
    assert rows[107]["Phone"] == " 555 " and rows[107]["DateCreated"] == "08/14/2021"
    assert rows[105]["changed_at"].isoformat() == "2021-08-20T12:16:23.116940"


def test_no_files_means_no_rows(spark, tmp_path):
    empty = tmp_path / "export"
    os.makedirs(empty)
    df = read_contact_export(spark, str(empty))
    assert df.schema == CONTACT_CHANGES and df.count() == 0
    assert read_contact_export(spark, str(tmp_path / "missing")).count() == 0


def test_files_with_other_column_orders_and_quoted_values(spark, tmp_path):
    # Names and numbers are made up for the test; the export has the six fields of the CRM.
    (tmp_path / "1.csv").write_text('VanID,FirstName,LastName,Phone,PhoneOptInStatus,DateCreated\n1,"Ann ""Nan""",Lee,555,1.0,2021-08-01\n')
    (tmp_path / "2.csv").write_text('LastName,FirstName,VanID,Phone,PhoneOptInStatus,DateCreated\nSmith,"Bob\nJr",2,556,1.0,2021-08-02\n')
    found = {r["VanID"]: (r["FirstName"], r["LastName"], r["changed_at"]) for r in read_contact_export(spark, str(tmp_path)).collect()}
    assert found == {1: ('Ann "Nan"', "Lee", None), 2: ("Bob\nJr", "Smith", None)}
