"""The whole pipeline on a small corpus that is made up here."""

from __future__ import annotations

import random

import corpus_pipeline


def _corpus():
    rng = random.Random(11)
    vocabulary = [a + b for a in "ba ce di fo gu la me ni po ru".split() for b in "ban cel dim fort gul lant mer nist pol rund".split()]
    text = lambda n: "\n".join(" ".join(rng.choice(vocabulary) for _ in range(12)) for _ in range(n))
    item = text(3)
    rows = {i: text(rng.randint(8, 20)) for i in range(1, 200)}
    rows |= {300: rows[5], 301: rows[6] + " one more word", 302: item + "\n" + text(2), 303: "too short", 304: "again and again " * 60}
    rows[305] = text(10) + "\nwrite to ann@site.example or bob@site.example"
    return item, rows


def test_planted_cases_go_and_clean_documents_stay(spark, documents, scratch_dir):
    item, rows = _corpus()
    table = documents([*rows.items(), (None, "no id and too short"), (None, rows[7].replace("\n", " ", 1) + " " + rows[8])])
    table.write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    docs, kept = spark.read.parquet(f"{scratch_dir}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, scratch_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
        kept[name] = {r.doc_id: r.text for r in docs.collect()}
        assert name == "mixture" or docs.columns == table.columns
    clean = set(range(1, 200))
    assert clean <= kept["personal_data"].keys() and {303, 304} & kept["quality"].keys() == set()
    assert docs.where("doc_id is null and text like '%too short%'").isEmpty()
    assert {300, 301} <= kept["quality"].keys() and {300, 301} & kept["near_duplicates"].keys() == set()
    assert 302 in kept["near_duplicates"] and 302 not in kept["decontamination"]
    assert kept["personal_data"][305].endswith("write to [EMAIL] or [EMAIL]")
    assert corpus_pipeline.run(spark, scratch_dir).count() == docs.count() > 0
