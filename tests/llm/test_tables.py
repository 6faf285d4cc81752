"""Small cases for sharding, mixing, preference pairs and archives. All rows are made up."""

import hashlib
from collections import defaultdict

from pyspark.sql import functions as F

from cumulus.llm import archives, mixing, preferences, shards
from cumulus.llm.components import components
from cumulus.session import fresh_dir


def test_components_of_a_long_path_and_a_star(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (3, 2)]
    found = {r.a: r.b for r in components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()}
    assert found == {**{i: 0 for i in range(1, 41)}, **{i: 100 for i in range(101, 130)}}


def test_one_more_shard_takes_rows_only_into_itself(spark):
    tree = shards.shard_tree(6)
    docs = spark.range(4000).select(F.col("id").alias("doc_id"), F.lit("x").alias("slot"))
    placed = shards.place_in_shards(docs, tree)
    rows = placed.withColumn("more", shards.shard_of(F.col("doc_id").cast("string"), shards.grown(tree))).collect()
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
        assert r.more in (r.shard, 6)
    assert set(slots) == set(range(6))
    assert all(sorted(s) == list(range(len(s))) and 500 < len(s) < 850 for s in slots.values())
    assert 400 < sum(r.more == 6 for r in rows) < 750


def test_mix_meets_its_targets(spark):
    texts = [(i, " ".join("w" * (i % 9)), source) for i, source in enumerate(["a"] * 600 + ["b"] * 100 + ["c"] * 300 + [None] * 200)]
    docs = spark.createDataFrame([*texts, (5000, None, "a"), (5001, "", "empty")], "doc_id bigint, text string, source string")
    rows = mixing.mix_sources(docs, [3.0, 1.0, 2.0], 1.5, 2).collect()
    taken, target, size = defaultdict(int), {}, {}
    for r in rows:
        taken[r.source] += r.copies * r.size
        target[r.source], size[r.source] = r.target, r.source_size
        assert r.copies <= 2
    assert len(rows) == 1202
    assert abs(sum(target.values()) - 1.5 * sum(size.values())) < 1e-6
    assert all(abs(taken[s] - target[s]) <= 8 and target[s] <= 2 * size[s] for s in target)
    assert [s for s in target if target[s] == 2 * size[s]]


def test_preferences_share_their_prompt(spark):
    def say(*turns):
        return [{"role": role, "text": text} for role, text in turns]

    start = [("system", "Be brief."), ("user", "Hi?")]
    rows = [
        (1, say(*start, ("assistant", "Yes."), ("user", "More"), ("assistant", "No.")), say(*start, ("assistant", "Well."))),
        (2, say(("user", None), ("assistant", "A")), say(("user", None), ("assistant", "A"))),
        (3, None, say((None, "x"))),
    ]
    turn = "array<struct<role:string,text:string>>"
    got = {r.conv_id: r for r in preferences.format_preferences(spark.createDataFrame(rows, f"conv_id int, chosen {turn}, rejected {turn}")).collect()}
    assert got[1].prompt == "<|system|>\nBe brief.<|end|>\n<|user|>\nHi?<|end|>\n"
    assert [got[1].chosen[a:b] for a, b in got[1].chosen_spans] == ["Yes.<|end|>", "No.<|end|>"]
    assert [got[1].rejected[a:b] for a, b in got[1].rejected_spans] == ["Well.<|end|>"]
    assert (got[2].prompt_turns, got[2].chosen) == (1, got[2].rejected)
    assert (got[3].prompt, got[3].chosen, got[3].rejected) == ("", "", "<|unknown|>\nx<|end|>\n")


def test_turns_are_gathered_in_order(spark):
    rows = [(1, 1, "user", "b"), (1, 0, "system", "a"), (1, 1, "user", "b"), (None, 0, "user", "c")]
    turns = preferences.gather_turns(spark.createDataFrame(rows, "conv_id int, turn int, role string, text string")).collect()
    assert [(r.conv_id, [tuple(t) for t in r.turns]) for r in turns] == [(1, [("system", "a"), ("user", "b")])]


def test_archives_return_every_page(spark):
    long = "<p>é</p>" * 300
    pages = [(i, f"http://h{i % 5}.example.org/{i}", f"{long}{i % 40}" if i % 2 else f"short {i % 3}") for i in range(300)]
    pages += [(900, None, None), (901, "http://[bad", ""), (902, "http://x.example.org/a b", long)]
    table = spark.createDataFrame(pages, "page_id bigint, url string, html string").repartition(4)
    folder = fresh_dir(spark, "archives")
    places = archives.write_archives(table, folder)
    got = {r.id: r for r in archives.read_records(places, archives.write_index(places, folder), folder).collect()}
    holder = {html: i for i, _, html in sorted(pages, key=lambda p: p[0])}
    assert set(got) == {i for i, _, _ in pages}
    for i, _, html in pages:
        data, row = (html or "").encode(), got[i]
        assert (row.payload_bytes, row.payload_digest) == (len(data), hashlib.sha1(data).hexdigest())
        if len(data) >= 1000 and holder[html] != i:
            assert (row.record_type, row.refers_to, row.payload) == ("revisit", holder[html], None)
        else:
            assert (row.record_type, row.refers_to, bytes(row.payload)) == ("response", None, data)
    missing = spark.createDataFrame([("zzz", 1), ("", -5)], "key string, id bigint")
    assert archives.read_records(missing, archives.write_index(places, folder), folder).count() == 0


def test_pages_without_an_id_are_archived_too(spark):
    long = "<p>x</p>" * 300
    pages = [(None, "http://a.org/", long), (None, "http://a.org/", "short"), (None, None, None), (-3, "http://a.org/", long), (4, "http://a.org/", long)]
    for part in (pages, pages[:3]):
        table = spark.createDataFrame(part, "page_id bigint, url string, html string")
        folder = fresh_dir(spark, "archives")
        places = archives.write_archives(table, folder)
        got = archives.read_records(places, archives.write_index(places, folder), folder).collect()
        found = sorted((r.id or 0, r.url, r.record_type, r.payload_bytes) for r in got)
        want = [(i or 0, url or "", "revisit" if i == -3 else "response", len(html or "")) for i, url, html in part]
        assert found == sorted(want)


def test_capture_keys_reverse_hosts():
    assert archives.capture_key("http://www.a.org:8080/b?c=1#d") == "org,a,www:8080)/b?c=1"
