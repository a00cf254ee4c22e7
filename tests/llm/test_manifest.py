"""Hash trees against a plain recursion, on made-up rows."""

from hashlib import sha256

from daywatch.llm.manifest import build_manifest, fields_digest, prove_rows


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def climb(nodes):
    """(top, for each node its siblings upwards)."""
    ways, held, level = [[] for _ in nodes], [[i] for i in range(len(nodes))], nodes
    while len(level) > 1:
        for at in range(0, len(level), 2):
            for a, b in ((at, at + 1), (at + 1, at)):
                if max(a, b) < len(level):
                    for i in held[a]:
                        ways[i].append(level[b])
        held = [sum(held[i : i + 2], []) for i in range(0, len(held), 2)]
        level = [digest(*level[i : i + 2]) for i in range(0, len(level), 2)]
    return level[0], ways


def check(spark, sizes, levels):
    rows = [(i * 7 % 1009, name, f"é{i}" if i % 5 else None, "own") for name, size in sizes.items() for i in range(size)]
    docs = spark.createDataFrame(rows, "doc long, lang string, text string, digest string").select("*", fields_digest("doc", "lang", "text").alias("leaf"))
    manifest = build_manifest(docs.select("doc", "lang", "leaf", "digest", (docs.doc % 3).alias("place")), tree_col="lang", id_col="doc", digest_col="leaf", levels=levels)
    got = {(r.tree, r.id): r for r in prove_rows(manifest).collect()}
    changed = {(r.tree, r.id): r.verified for r in prove_rows(manifest, "kept.digest").collect()}
    assert len(got) == len(changed) == len(rows) and not any(changed.values())
    trees = {}
    for name in sorted(sizes, key=lambda x: (x or "").encode()):
        leaves = []
        for doc, _, text, _ in sorted(x for x in rows if x[1] == name):
            fields = [None if x is None else str(x) for x in (doc, name, text)]
            leaves.append((doc, digest(*("-" if x is None else f"{len(x.encode())}:{x}" for x in fields))))
        trees[name] = leaves, *climb([leaf for _, leaf in leaves])
    root, above = climb([top for _, top, _ in trees.values()])
    for (name, (leaves, top, ways)), upper in zip(trees.items(), above, strict=True):
        for (doc, leaf), way in zip(leaves, ways, strict=True):
            r = got[name, doc]
            assert (r.digest, r.subroot, r.root, r.folded_root, r.verified, r.proof_sha256) == (leaf, top, root, root, True, digest(*way, *upper))
            assert (r.kept.digest, r.kept.place) == ("own", doc % 3)


def test_proofs_equal_a_plain_recursion(spark):
    check(spark, {None: 1, "de": 37, "en": 300, "é": 2, "fr": 8, "z": 9}, 3)


def test_one_row_is_its_own_tree(spark):
    check(spark, {"en": 1}, 12)


def test_an_empty_table_has_no_proofs(spark):
    rows = spark.createDataFrame([], "doc long, lang string, leaf string")
    assert prove_rows(build_manifest(rows, tree_col="lang", id_col="doc", digest_col="leaf")).count() == 0
