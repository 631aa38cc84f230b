"""Damaged archives, odd CSV text and odd HTML, all made up for the tests."""

import io
import zipfile

from crashlake.sources import archives, portal


def _zip(members):
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as z:
        for name, text in members.items():
            z.writestr(name, text)
    return out.getvalue()


def test_archives_give_all_records_or_one_error(spark):
    long = "x" * 200_000
    rows = [
        (1, _zip({"a.csv": f'ID,Text\r\n1,"say ""hi"""\n2,{long}\n3,one\rtwo\n', "docs/readme.txt": "no"})),
        (2, _zip({"a.csv": "ID\n1\n", "b.csv": 'ID,T\n1,"a"b\n'})),
        (3, b"not an archive"),
    ]
    table = spark.createDataFrame(rows, "archive_id long, content binary")
    found = archives.unzip_archives(table).collect()
    good = {r.record_no: r.fields for r in found if r.archive_id == 1}
    assert good == {1: ["ID", "Text"], 2: ["1", 'say "hi"'], 3: ["2", long], 4: ["3", "one\rtwo"]}
    assert [(r.member, r.error is None) for r in found if r.archive_id == 2] == [(None, False)]
    assert [(r.member, r.error is None) for r in found if r.archive_id == 3] == [(None, False)]


def test_links_take_their_own_attributes_and_tags_may_be_long(spark):
    name = portal.LINK_CLASS
    html = (
        f'<a title="see href=" class="x {name}" href="/f/2024_DATA_SA_Crash.csv">a</a>'
        f'<a data-class="{name}" class="other" href="/f/b.csv">b</a>'
        f'<a class="{name}" title="{"y>" * 20_000}" href="/f/c.zip">c</a><a class="{name}" href="">d</a>'
    )
    found = portal.resource_links(spark.createDataFrame([(1, html)], "page_id long, html string")).collect()
    assert [(r.anchor_no, r.href) for r in found] == [(1, "/f/2024_DATA_SA_Crash.csv"), (2, "/f/c.zip")]
