"""A new encoder's collection holds complete documents only."""

import datetime as dt

from pagevec.plans.migrate import NEW_ENCODER, migrate_encoder
from pagevec.sources import store

PAGES = ("page_id long, document_id string, page_number int, total_pages int, encoder_id string, written_at timestamp, "
         "filename string, file_type string, tokens array<array<float>>")


def page(i, document, number, total, hour=0, encoder=NEW_ENCODER, tokens=None):
    tokens = [[float(i), 1.0], [float(i), 3.0]] if tokens is None else tokens
    return (i, document, number, total, encoder, dt.datetime(2027, 1, 1, hour), "f.pdf", "pdf", tokens)


def test_complete_documents_are_stored_once(spark, scratch):
    rows = [page(1, "whole", 1, 2, 5), page(2, "whole", 1, 2, 1), page(3, "whole", 2, 2, 2), page(4, "whole", 2, 2, 2),
            page(5, "old", 1, 1, encoder="other"), page(6, "gap", 1, 3), page(7, "gap", 3, 3), page(8, "bad", 1, 1, tokens=[]),
            page(9, "none", 1, 0)]
    path = f"{scratch}/pages-next"
    for _ in range(2):
        report = {r.document_id: tuple(r)[1:] for r in migrate_encoder(spark.createDataFrame(rows, PAGES), path).collect()}
        assert report == {"whole": (2, True, [], [1, 4]), "old": (1, False, [1], None), "gap": (3, False, [2], None),
                          "bad": (1, False, [1], None), "none": (0, False, [], None)}
        points = store.read_points(spark, path).orderBy("payload.page_number").collect()
        assert [(p.collection_name, p.vector, p.payload.page_number, p.payload.total_pages) for p in points] == [
            ("pages-next", [1.0, 2.0], 1, 2), ("pages-next", [4.0, 2.0], 2, 2)]
