"""Fetching release files into a landing folder, with made-up answers of a portal."""

import io
import os
import zipfile

from crashlake.sources.portal import fetch_files


def archive(members):
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as file:
        for name, text in members.items():
            file.writestr(name, text)
    return out.getvalue()


def answer(request):
    with open(os.path.join(request["answers"], "asked"), "a") as log:
        log.write(request["file_name"] + "\n")
    if request["content"] is None:
        raise ConnectionError("no answer")
    return request["content"]


def test_failures_change_no_other_file_and_reruns_fetch_what_is_missing(spark, tmp_path):
    good = archive({"b_DATA_SA_Crash.csv": "x,y\n1,2\n", "docs/readme.txt": "hello", "a.csv": "z" * 100_000})
    damaged = bytearray(archive({"inside.csv": "".join(map(str, range(9000))), "fine.csv": "1"}))
    damaged[2000] ^= 0xFF
    files = {"one.csv": b"a,b\n", "all.zip": good, "damaged.zip": bytes(damaged), "none.zip": b"no archive", "gone.csv": None, "out.zip": archive({"../escaped.csv": "1"}), "empty.zip": archive({})}
    folder = tmp_path / "landed"

    def fetched(files):
        rows = [(name, content, str(tmp_path)) for name, content in files.items()]
        requests = spark.createDataFrame(rows, "file_name string, content binary, answers string")
        return {r.file_name: r for r in fetch_files(requests, folder.as_uri(), answer).collect()}

    def asked():
        return sorted((tmp_path / "asked").read_text().split())

    found = fetched(files)
    assert {name: r.landed_files for name, r in found.items() if r.status == "landed"} == {
        "one.csv": ["one.csv"], "all.zip": ["a.csv", "b_DATA_SA_Crash.csv", "docs/readme.txt"], "empty.zip": []}
    assert all((r.status == "failed") == bool(r.error) and (r.status == "landed" or r.landed_files == []) for r in found.values())
    landed = {str(p.relative_to(folder)) for p in folder.rglob("*") if p.is_file() and not str(p.relative_to(folder)).startswith("_")}
    assert landed == {"one.csv", "a.csv", "b_DATA_SA_Crash.csv", "docs/readme.txt"} and not (tmp_path / "escaped.csv").exists()
    assert (folder / "docs/readme.txt").read_text() == "hello" and asked() == sorted(files)

    (tmp_path / "asked").unlink()
    again = fetched({**files, "gone.csv": b"now"})
    assert again["gone.csv"].status == "landed" and again["all.zip"] == found["all.zip"]
    assert asked() == ["damaged.zip", "gone.csv", "none.zip", "out.zip"]
