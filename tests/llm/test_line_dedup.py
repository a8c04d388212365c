from starloom.llm.line_dedup import drop_site_lines

SCHEMA = "doc_id long, text string, source string, site string, lines int"


def cleaned(spark, rows, **settings):
    docs = spark.createDataFrame([(i, text, source, "clash", 0) for i, text, source in rows], SCHEMA)
    result = drop_site_lines(docs, **settings)
    assert result.columns == docs.columns
    return sorted(((r.doc_id, r.text) for r in result.collect()), key=repr)


def test_matches_plain_count(spark):
    rows = [(i, f"own text number {i} of the site\nMenu \n\nonly {i % 3}", "a" if i % 2 else None) for i in range(40)]
    expected = []
    for i, text, source in rows:
        same = [t for _, t, s in rows if s == source]
        common = {line.strip() for line in text.split("\n") if line.strip()
                  and sum(line.strip() in [x.strip() for x in t.split("\n")] for t in same) > 0.5 * len(same)}
        expected.append((i, "\n".join(line for line in text.split("\n") if line.strip() not in common)))
    assert cleaned(spark, rows, most_share=0.5) == sorted(expected, key=repr)
    assert all("Menu" not in text for _, text in expected)


def test_copies_count_once_and_stubs_lose_their_footer(spark):
    copies = [(i, "a page that was copied\nwith two lines", "s") for i in range(20)]
    others = [(100 + i, f"something else about {i}", "s") for i in range(20)]
    stubs = [(200 + i, "All rights reserved\n" + "x" * i, "t") for i in range(8)]
    odd = [(300, None, "s"), (301, "", "s"), (301, "", "s"), (None, "alone", None)]
    rows = copies + others + stubs + odd
    freed = [(i, "x" * (i - 200)) for i, _, _ in stubs]
    assert cleaned(spark, rows) == sorted([(i, t) for i, t, _ in copies + others + odd] + freed, key=repr)


def test_near_copies_of_an_article_count_once(spark):
    article = "\n".join(" ".join(f"word{line}x{i}" for i in range(60)) for line in range(10))
    copies = [(i, f"{article}\nprinted {i}\nAll rights reserved", "s") for i in range(12)]
    others = [(100 + i, f"a story about number {i} and what became of {i * i}\nAll rights reserved", "s") for i in range(200)]
    expected = [(i, text.removesuffix("\nAll rights reserved")) for i, text, _ in copies + others]
    assert cleaned(spark, copies + others) == sorted(expected, key=repr)


def test_small_sites_lose_their_boilerplate_too(spark):
    rows = [(i, f"a story about number {i} and what became of {i * i}" + "\nContact us" * (i < 3), "s") for i in range(40)]
    rows += [(100 + i, f"the {i} and only tale of the {i * i} small sites\nImprint", "t") for i in range(4)]
    assert cleaned(spark, rows) == sorted(((i, text.split("\n")[0]) for i, text, _ in rows), key=repr)


def test_sites_that_are_mostly_menu_lose_it_at_every_size(spark):
    menu = "\n".join(" ".join(f"item{line}x{i}" for i in range(30)) for line in range(10))
    rows = [(100 * n + i, f"{menu}\nown line {i} of {n}", f"site of {n}") for n in (4, 12, 30) for i in range(n)]
    assert cleaned(spark, rows) == sorted(((i, text.split("\n")[-1]) for i, text, _ in rows), key=repr)


def test_no_documents(spark):
    assert cleaned(spark, []) == []
