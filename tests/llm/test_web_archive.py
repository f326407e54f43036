import hashlib

import zstandard

from ledgerlens.llm import web_archive


def test_round_trip_revisits_and_random_access(spark, scratch_dir):
    page = "<p>" + "same text " * 20 + "</p>"
    rows = [(5, "http://a.example/x y\n", page), (3, None, page), (9, "u", page), (1, "u", "short"), (2, "u", "short"), (4, "u", None), (6, "u", "")]
    rows += [(i, f"http://b.example/{i}", f"{i} é " * 9000) for i in range(100, 140)] + [(3, None, page)]
    path = str(scratch_dir / "archive")
    table = spark.createDataFrame([(*r, 1) for r in rows], "page_id long, url string, html string, _page int")
    web_archive.write_archives(table.drop("_page"), path)

    got = web_archive.read_records(spark, path).collect()
    assert sorted((int(r.page), r.record_type, r.refers_to) for r in got) == sorted(
        (i, "revisit" if i in (5, 9) else "response", "3" if i in (5, 9) else None) for i, _, _ in rows
    )
    html = {i: (h or "").encode() for i, _, h in rows}
    for r in got:
        assert r.payload_bytes == len(html[int(r.page)]) and r.payload_digest == hashlib.sha256(html[int(r.page)]).hexdigest()
        assert r.payload is None if r.record_type == "revisit" else bytes(r.payload) == html[int(r.page)]

    for place in web_archive.record_index(spark, path).where("page = '120'").collect():
        archive = open(place.path.removeprefix("file:"), "rb").read()
        record = web_archive.record_at(archive, place.frame, place.offset, place.length)
        assert web_archive.parsed_record(record)[6] == html[120]
        # Any Zstandard reader takes the whole file.
        whole = zstandard.ZstdDecompressor().stream_reader(archive, read_across_frames=True).read()
        assert record in whole


def test_no_pages(spark, scratch_dir):
    path = str(scratch_dir / "no-pages")
    web_archive.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), path)
    assert web_archive.read_records(spark, path).count() == 0
