from regiflow.llm import decontaminate, queries


def plain(text, items, window=10):
    """Hit positions and items of one text by trying every window at every position."""
    found, hit, ids = decontaminate.words(text), set(), set()
    for item, item_text in items:
        own = decontaminate.words(item_text)
        for i in range(max(1, len(own) - window + 1)) if own and item is not None else ():
            part = own[i : i + window]
            for start in range(len(found) - len(part) + 1):
                if found[start : start + len(part)] == part:
                    hit.update(range(start, start + len(part)))
                    ids.add(str(item))
    return len(found), sorted(hit), sorted(ids)


def test_stored_documents(spark, small):
    items = [tuple(r) for r in spark.read.parquet(f"{small}/benchmark.parquet").select("item_id", "text").collect()][:8]
    docs = spark.read.parquet(f"{small}/documents.parquet").select("doc_id", "text")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = {r.doc_id: (r.n_words, r.hit_words, r.hit_items) for r in decontaminate.benchmark_hits(docs, benchmark).collect()}
    assert found == {r.doc_id: plain(r.text, items) for r in docs.collect()}
    assert all(len(r.items_sha256) == 64 for r in queries.contaminated_documents(spark, small).collect())


ITEMS = [
    (1, "One two three four five six seven eight nine ten eleven twelve"), (2, "same line AGAIN, word"), (2, "same line AGAIN, word"),
    (3, None), (4, ""), (None, "lorem ipsum"), (5, "漢字"), (10, "a a a"), (11, "dolor sit amet lorem ipsum dolor sit amet lorem ipsum dolor"),
]


def test_odd_rows_in_one_or_many_blocks(spark, odd_documents, no_documents):
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    docs = odd_documents.unionByName(
        spark.createDataFrame([(90, "x one two THREE four five six seven eight nine ten. a a a a"), (91, "two three four five six seven eight nine ten")], "doc_id long, text string"),
        allowMissingColumns=True,
    )
    expected = sorted(((r.doc_id, *plain(r.text, ITEMS)) for r in docs.collect()), key=repr)
    for block_words in (5_000_000, 25):
        rows = decontaminate.benchmark_hits(docs, items, block_words=block_words).collect()
        assert sorted(((r.doc_id, r.n_words, r.hit_words, r.hit_items) for r in rows), key=repr) == expected
    assert decontaminate.benchmark_hits(no_documents, items).count() == 0
    assert {r.n_words for r in decontaminate.benchmark_hits(docs, items.where("false")).collect()} == {e[1] for e in expected}


