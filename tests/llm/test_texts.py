"""Small cases with brute-force answers for the operators on document texts. All texts are made up."""

import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from cumulus.llm import decontaminate, jaccard, meetings, ordinal, passages, pieces, rules
from cumulus.llm.boosting import fit_trees
from cumulus.llm.labelled import labelled_sample
from cumulus.llm.words import run_hashes, word_hashes

SCHEMA = "doc_id bigint, text string, id string"


def made_up_texts():
    """Random words with copies, near copies, shared passages, odd white space, null and empty texts."""
    rng = random.Random(4)
    words = [f"w{i}" for i in range(400)]
    texts = [" ".join(rng.choices(words, k=rng.choice([1, 2, 5, 30, 80, 300]))) for _ in range(40)]
    passage = " ".join(rng.choices(words, k=30))
    for i in range(0, 20, 2):
        texts[i] = f"{texts[i]}\n{passage}\t {texts[i + 1]}"
    for base in (texts[0], texts[3] + " " + passage + " " + passage):
        for _ in range(8):
            near = base.split()
            near[rng.randrange(len(near))] = "changed"
            texts.append(" ".join(near))
        texts += [base, base.upper()]
    return [*texts, "same word " * 60, " x　y", "", "  \n", None, "Ünï çödé 文字 😀"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "another column") for i, t in enumerate(made_up_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(4).cache()


def split(text):
    return (text or "").encode().split()


def test_word_and_run_hashes_tell_words_apart():
    text = " ".join(t for t in made_up_texts() if t).encode()
    words = text.split()
    hashes = word_hashes(text)
    assert len(hashes) == len(words) and len(set(hashes.tolist())) == len(set(words))
    for length in (1, 2, 3, 5, 20):
        runs = [tuple(words[i : i + length]) for i in range(len(words) - length + 1)]
        found = run_hashes(hashes, length)
        assert len({(h, r) for h, r in zip(found.tolist(), runs)}) == len(set(runs)) == len(set(found.tolist()))


def test_repeated_passages_match_brute_force(docs):
    seen, want = set(), {}
    for i, text in enumerate(made_up_texts()):
        words, gone = split(text), set()
        for at in range(len(words) - 19):
            window = tuple(words[at : at + 20])
            if window in seen:
                gone.update(range(at, at + 20))
            seen.add(window)
        want[i] = (len(words), len(gone), b" ".join(w for k, w in enumerate(words) if k not in gone).decode())
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in passages.remove_repeated_passages(docs).collect()}
    assert got == want and any(n for _, n, _ in want.values())


@pytest.mark.parametrize(("shingle", "percent"), [(3, 90), (5, 80)])
def test_near_duplicate_groups_match_brute_force(docs, shingle, percent, monkeypatch):
    monkeypatch.setattr(jaccard, "BLOCK_SHINGLES", 500)  # so that groups are cut into blocks
    monkeypatch.setattr(jaccard, "BLOCK_PROFILES", 3)
    sets = {}
    for i, text in enumerate(made_up_texts()):
        words = [w.lower() for w in split(text)]
        n = min(shingle, len(words))
        sets[i] = {tuple(words[k : k + n]) for k in range(len(words) - n + 1)} if n else set()
    root = {i: i for i in sets}

    def find(i):
        return i if root[i] == i else find(root[i])

    for i in sets:
        for j in range(i):
            if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                a, b = sorted((find(i), find(j)))
                root[b] = a
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard.near_duplicate_groups(docs, shingle=shingle, percent=percent).collect()}
    assert got == {i: (len(s), find(i)) for i, s in sets.items()}


@pytest.mark.parametrize("percent", [80, 90])
def test_sets_that_are_just_similar_enough_share_a_signature(percent):
    rng = np.random.default_rng(percent)
    edges = jaccard._band_edges(percent)
    signed = []
    for size in [*range(1, 60), *range(60, 2000, 97)] * 8:
        both = rng.integers(0, 1 << 64, size, np.uint64)
        changed = size * (100 - percent) // 100  # elements that only one of the two sets has
        other = int(rng.integers(0, changed + 1))
        a, b = np.sort(both[other:]), np.sort(both[: size - changed + other])
        x, y = (jaccard.signatures(s, percent, edges) for s in (a, b))
        assert not changed or len(np.intersect1d(x, y)), (size, changed, other)
        assert jaccard.possible_links(np.array([np.frombuffer(jaccard.profile(s), np.uint8) for s in (a, b)], np.int16), np.array([len(a), len(b)]), percent)
        signed.append(len(x) / size)
    assert np.mean(signed) < 2


def test_shared_signatures_meet_and_take_few_bytes_each():
    rng = np.random.default_rng(3)
    signed = [(int(member), rng.integers(0, 1 << 64, 400, np.uint64)) for member in rng.integers(0, 1 << 32, 5000)]
    shared = {tuple(sorted((signed[i][0], signed[i + 1][0]))) for i in range(0, 5000, 10)}
    for i in range(0, 5000, 10):
        signed[i][1][7] = signed[i + 1][1][9]
    members = np.repeat(np.array([m for m, _ in signed], np.uint32), 400)
    packed = meetings._pack(np.concatenate([found for _, found in signed]), members, 2)
    assert sum(len(zlib.compress(row, 1)) for row in packed.column(1).to_pylist()) < 7 * len(members)
    groups = {}
    for row in meetings._meetings([packed]):
        for hub, member in zip(*(np.asarray(column).view(np.uint32).tolist() for column in row.columns)):
            groups.setdefault(hub, set()).add(member)
    found = {(hub, member) for hub, group in groups.items() for member in group if hub != member}
    assert shared <= found and len(found) < len(shared) + 2000
    assert all(hub == min(group) for hub, group in groups.items())


def test_benchmark_passages_are_found_with_edits_and_clean_texts_are_left(spark):
    rng = random.Random(1)
    words = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 8))) for _ in range(300)]
    item = " ".join(words[:30])
    edited = item[:50] + "zz" + item[50:90] + item[92:]
    rows = [(1, f"Before it\n {item.upper()} and after"), (2, f"x {edited} y"), (3, " ".join(words[30:])), (4, None), (5, ""), (6, item[: len(item) // 2]), (None, item)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    benchmark = spark.createDataFrame([(7, item), (8, item), (9, None), (10, "short")], "item_id bigint, text string")
    got = {(r.doc_id, r.item_id): r.edits for r in decontaminate.benchmark_passages(docs, benchmark).collect()}
    assert got == {(1, 7): 0, (2, 7): 4, (None, 7): 0}
    assert decontaminate.benchmark_passages(docs, benchmark.limit(0)).count() == 0


def test_a_text_may_begin_with_an_edited_benchmark_passage():
    rng = random.Random(4)
    # Made up for the test: a passage of random letters, damaged on purpose below.
    item = "".join(rng.choices("abcdefghij", k=230))
    passages = decontaminate.Passages.of([(1, item)])
    shortened = item[:115] + item[116:]
    assert list(decontaminate._find(shortened + " and more", passages)) == [(0, 0, 229, 1)]
    assert list(decontaminate._find(shortened, passages)) == [(0, 0, 229, 1)]
    assert [hit[3] for hit in decontaminate._find(item[9:] + " and more", passages)] == [9]
    assert not list(decontaminate._find(item[40:] + " and more", passages))


def fewest_edits(passage: str, text: str) -> int:
    """Edits between a passage and the part of a text that is most like it, by the plain full table."""
    row = [0] * (len(text) + 1)
    for i, char in enumerate(passage, 1):
        above, row = row, [i]
        for j, other in enumerate(text, 1):
            row.append(min(above[j - 1] + (char != other), above[j] + 1, row[-1] + 1))
    return min(row)


def test_benchmark_passages_of_all_lengths_match_plain_search(spark, monkeypatch):
    rng = random.Random(8)
    # Made up for the test: passages of random letters, damaged on purpose in the documents.
    items = [(n, "".join(rng.choices("abcdefgh", k=n))) for n in [1, 3, *range(5, 61)]]
    docs = []
    for n, item in items[1:]:
        for _ in range(3):
            damaged = list(item)
            for _ in range(rng.randint(0, n // 10 + 1)):
                damaged[rng.randrange(n)] = rng.choice(["", "x", "yz", "a"])
            docs.append((len(docs), "".join([*rng.choices("stuvw", k=rng.randint(0, 30)), *damaged, *rng.choices("stuvw", k=rng.randint(0, 30))])))
    wanted = {(d, n) for d, text in docs for n, item in items if fewest_edits(item, text) <= n // 10}
    table = spark.createDataFrame(docs, "doc_id bigint, text string")
    spaced = [(100 + n, f" {text.upper()}\t") for n, text in items]
    benchmark = spark.createDataFrame([*items, *spaced, (0, None), (-1, " ")], "item_id bigint, text string")
    for chars in (decontaminate.BLOCK_CHARS, 500):
        monkeypatch.setattr(decontaminate, "BLOCK_CHARS", chars)
        found = decontaminate.benchmark_passages(table, benchmark).collect()
        assert {(r.doc_id, r.item_id) for r in found} == wanted
        assert all(r.edits <= r.item_id // 10 for r in found)


def test_counts_of_documents(spark):
    text = "a b c a b c\n# x%\n\n# x%\ndé"
    (row,) = rules.judge_documents(spark.createDataFrame([(1, text)], "doc_id bigint, text string"), fit_trees(np.zeros((0, 10)), np.zeros(0), np.zeros(10))).collect()
    assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (11, 14, 4, 1, 6)
    assert row.base_failed and not row.kept


def test_trees_follow_their_constraints_and_learn():
    rng = np.random.default_rng(0)
    rows = rng.random((3000, 2))
    labels = (rows[:, 0] + 0.3 * np.sin(9 * rows[:, 1]) + rng.normal(0, 0.1, 3000) > 0.6).astype(float)
    trees = fit_trees(rows[:2000], labels[:2000], np.array([1, 0]))
    assert ((trees.scores(rows[2000:]) > 0) == (labels[2000:] > 0)).mean() > 0.9
    grid = np.stack([np.linspace(0, 1, 50), np.full(50, 0.4)], axis=1)
    assert (np.diff(trees.scores(grid)) >= 0).all()


def test_grades_and_rules_on_held_out_documents(spark):
    rng = random.Random(2)
    plain = [f"word{i}" for i in range(50)]
    rows = []
    for i in range(900):
        words = rng.choices(plain, k=80)
        if i % 3 == 0:
            words[5:7] = ["nasty", "insult"]
        if i % 3 == 1:
            words = [w.upper() + "!!" for w in words]
        rows.append((i, " ".join(words), i % 3))
    table = spark.createDataFrame(rows, "doc_id bigint, text string, grade int")
    docs, labels = table.select("doc_id", "text"), table.filter("doc_id < 600").select("doc_id", "grade")
    model = ordinal.fit_grades(labelled_sample(docs, labels, F.col("grade")))
    graded = ordinal.grade_documents(docs, model).join(table.filter("doc_id >= 600"), "doc_id").collect()
    assert np.mean([round(r.expected_grade) == r.grade for r in graded]) > 0.95
    trees = rules.fit_rules(labelled_sample(docs, labels, (F.col("grade") != 1).cast("int")))
    judged = rules.judge_documents(docs, trees).join(table, "doc_id").collect()
    assert np.mean([r.kept == (r.grade != 1) for r in judged]) > 0.95
    assert rules.accepted_documents(docs, trees).count() == sum(r.kept for r in judged)


def test_token_counts_equal_those_of_a_unigram_tokenizer(docs):
    tokenizers = pytest.importorskip("tokenizers")
    rng = random.Random(3)
    parts = {"".join(rng.choices("w0123456789 same", k=rng.randint(1, 4))).replace(" ", "") for _ in range(300)} - {""}
    listed = [(p, -float(rng.randint(1, 9))) for p in sorted(parts | {pieces.SPACE + p for p in parts} | {pieces.SPACE})]
    lowest = min(score for _, score in listed)
    exact = tokenizers.Tokenizer(tokenizers.models.Unigram([("<unk>", 0.0), *((f"<0x{i:02X}>", lowest) for i in range(256)), *listed], 0, True))
    want = {i: len(exact.encode(pieces.SPACE + t.replace(" ", pieces.SPACE)).ids) if t else 0 for i, t in enumerate(made_up_texts())}
    assert {r.doc_id: r.n_tokens for r in pieces.count_tokens(docs, pieces.Vocabulary(tuple(listed))).collect()} == want


def test_empty_tables_give_empty_results(docs):
    none = docs.limit(0)
    assert passages.remove_repeated_passages(none).count() == 0
    assert jaccard.near_duplicate_groups(none).count() == 0
    assert pieces.count_tokens(none, pieces.Vocabulary(())).count() == 0


def test_rows_without_or_with_the_same_id(spark):
    text = " ".join(f"t{i}" for i in range(40))
    rows = spark.createDataFrame([(5, text), (5, text), (None, text), (9, text)], "doc_id bigint, text string")
    removed = sorted((r.doc_id or -1, r.n_removed) for r in passages.remove_repeated_passages(rows).collect())
    assert removed == [(-1, 0), (5, 40), (5, 40), (9, 40)]
    groups = sorted((r.doc_id or -1, r.component_id or -1) for r in jaccard.near_duplicate_groups(rows).collect())
    assert groups == [(-1, -1), (5, 5), (5, 5), (9, 5)]


def test_grades_know_inflected_forms_of_a_telling_word():
    rng = np.random.default_rng(3)
    plain = [" ".join(f"w{x}" for x in rng.integers(0, 60, 80)) for _ in range(400)]
    # Made-up insults: one stem with endings that the fitted texts and the judged one don't share.
    texts = [f"{t} grobl{chr(97 + i % 20)}{chr(97 + i // 20 % 20)}" if i % 4 == 0 else t for i, t in enumerate(plain)]
    grades = np.array([0 if i % 4 == 0 else 1 for i in range(400)])
    model = ordinal.OrdinalModel.fit([ordinal.features(t.encode()) for t in texts], grades)
    assert model.tails(ordinal.features(f"{plain[1]} groblzzz".encode()))[-1] < 0.5
    assert model.tails(ordinal.features(plain[1].encode()))[-1] > 0.5
