"""Page texts, neighbour search and the pipeline, on small rows that the tests invent."""

import math
import os

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from mailflow.llm import main_text, neighbours
from tests.plans import formatted_plan

ARTICLE = "<article><h1>A &amp; B</h1><p>One <b>bo</b>ld\n line.<br>Next<p>Two.</article>"


def page(article, extra=""):
    return (
        f"<html><head><title>t</title><style>p{{}}</style></head><body><nav><ul><li>Menu</ul></nav>{extra}"
        f"<div class='ad box'>Buy</div>{article}<aside>Side</aside><script>x='</p>'</script><footer>&copy; us"
    )


def test_main_text_of_odd_pages(spark):
    rows = [
        (1, "http://a.example/1", page(ARTICLE)),
        (2, None, None),
        (3, "not a url", ""),
        (4, "http://a.example/4", "plain < text &lt;b&gt;"),
        (5, "http://a.example/5", "<article>cut off <b>here"),
        (6, "http://a.example/6", page("<article>" + "<p>long text" * 20_000 + "</article>")),
        (6, "http://a.example/6", page("<article><div class=comments>me too</div><header><h1>Title</h1></header>x</article>")),
    ]
    found = main_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    texts = sorted((r.page_id, r.text) for r in found)
    assert texts[:5] == [(1, "A & B One bold line. Next Two."), (2, ""), (3, ""), (4, "plain < text <b>"), (5, "cut off here")]
    assert [t for i, t in texts[5:]] == ["Title x", " ".join(["long text"] * 20_000)]
    assert all(r.n_chars == len(r.text) for r in found)


def test_names_of_layout_do_not_cut_the_article():
    text = lambda html: main_text.main_text(html, frozenset())
    assert text("<body class='has-sidebar'><p>Story</p><div class='main-sidebar'>Links</div></body>") == "Story"
    assert text("<body class='sidebar'><main class='content with-sidebar'>Story</main></body>") == "Story"
    assert text("<div class='layout no-sidebar'><p>Story</p></div><div class='site-footer'>Us</div>") == "Story"
    assert text("<div class='sidebar-right'><article class='post comments-open'>Story</article><div id='comments'><article>Me</article></div></div>") == "Story"
    assert text("<article><header class='entry-header'><h1>Title</h1></header>Story<div class='share-links'>Share</div></article>") == "Title Story"
    assert text("<p>A story of some length</p><div class='related'><article>Next</article></div>") == "A story of some length"


def test_template_branches_are_learned_per_host(spark):
    strip = "<div class='strip'><span>Welcome to our site</span></div>"
    body = lambda i: f"<div class='story'><p>Story number {i} tells of {i * i} things.</p></div>"
    rows = [(i, f"http://b.example/{i}", f"<body>{strip}{body(i)}</body>") for i in range(12)]
    rows += [(100 + i, "http://c.example/same", f"<body>{strip}{body(1)}</body>") for i in range(12)]
    found = {r.page_id: r.text for r in main_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[3] == "Story number 3 tells of 9 things."
    assert found[105].endswith("Story number 1 tells of 1 things.")  # copies of one page are no template


def test_template_branches_are_learned_below_names_of_one_page(spark):
    strip = "<div class='strip' id='top'><span>Welcome to our site</span></div>"
    story = lambda i: f"<div class='story' id='story'><p>Story number {i} tells of {i * i} things.</p></div>"
    page = lambda i: f"<body class='postid-{i} about-{'abcdefghijkl'[i]}'><div class='wrap post-{i}' id='post-{i}'>{strip}{story(i)}</div></body>"
    rows = [(i, f"http://d.example/{i}", page(i)) for i in range(12)]
    found = main_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in found} == {i: f"Story number {i} tells of {i * i} things." for i in range(12)}


def test_neighbours_reach_nine_tenths_of_brute_force(spark):
    draw = np.random.default_rng(4)
    vectors = draw.standard_normal((900, 16)) + 3 * draw.standard_normal((9, 16))[np.arange(900) % 9]
    vectors[10] = vectors[20] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(1000, None), (1050, [0.0] * 16), (1100, [math.nan] * 16), (1150, [None] * 16), (1200, [1.0, 2.0]), (0, rows[0][1])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = neighbours.nearest_vectors(table, table.where("vec_id % 50 = 0")).toPandas()
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = 0
    for query in range(0, 900, 50):
        scores = unit @ unit[query]
        best = [i for i in np.lexsort((np.arange(900), -scores.round(12))) if i != query][:5]
        own = found[found["query_id"] == query].sort_values("rank")
        assert list(own["rank"]) == [1, 2, 3, 4, 5]
        assert np.allclose(own["score"], scores[own["vec_id"]], atol=1e-12)
        hits += len(set(best) & set(own["vec_id"]))
    assert hits >= 0.9 * 90
    assert list(found[(found["query_id"] == 0) & (found["rank"] <= 2)].sort_values("rank")["vec_id"]) == [10, 20]
    assert set(found["query_id"]) == set(range(0, 900, 50))
    assert neighbours.nearest_vectors(table.limit(0), table.limit(0)).count() == 0


def test_a_group_of_queries_gets_only_its_nearest_vectors():
    draw = np.random.default_rng(6)
    vectors = draw.standard_normal((700, 24))
    vectors[300:340] = vectors[7]
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    asking = np.array([0, 7, 50, 699])
    found = neighbours.ProjectionIndex(vectors).near(vectors[asking], 6)
    for query, rows in zip(asking, found, strict=True):
        if query == 7:
            assert list(rows) == [7, *range(300, 340)]
        else:
            assert set(rows) == set(np.argsort(-vectors @ vectors[query])[:6])


def test_single_precision_vectors_are_shuffled_as_they_are(spark):
    vectors = np.random.default_rng(8).standard_normal((120, 8)).astype("float32").astype(float)
    single = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>")
    found = neighbours.nearest_vectors(single, single.where("vec_id % 50 = 0"))
    double = single.withColumn("embedding", F.col("embedding").cast("array<double>"))
    assert sorted(found.collect()) == sorted(neighbours.nearest_vectors(double, double.where("vec_id % 50 = 0")).collect())
    assert "as array<double>" not in formatted_plan(found)


def test_an_index_of_fewer_vectors_than_wanted_gives_all():
    vectors = np.eye(3)
    assert [list(rows) for rows in neighbours.ProjectionIndex(vectors).near(vectors[:2], 6)] == [[0, 1, 2]] * 2


def test_pipeline_keeps_clean_documents(spark, odd_tables):
    docs = spark.read.parquet(f"{odd_tables}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, odd_tables)
        assert kept.columns == docs.columns, name
        ids = [r.doc_id for r in kept.select("doc_id").collect()]
        assert len(ids) == len(set(ids)) and len(ids) > 0.85 * docs.count(), name


def test_unlabelled_documents_stay(spark):
    rows = [(1, "A plain text.", None), (2, "\u0416\u0443\u043a", None), (3, "12 + 3", None), (4, "", None), (5, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").selectExpr("*", "'web' source", "length(text) n_chars")
    kept = corpus_pipeline.keep_known_languages(spark, docs, "").collect()
    assert {(r.doc_id, r.lang) for r in kept} == {(1, "und"), (2, "und")}


def test_rows_loaded_twice_stay_once(spark):
    text = "The river runs under a stone bridge and people walk along its green bank every evening."
    rows = [(1, text), (2, text), (3, "Something else stands here, about ships and the sea."), (3, "Another text of the same number, on bread and salt.")]
    docs = spark.createDataFrame(rows + rows, "doc_id long, text string").selectExpr("*", "'en' lang", "'web' source", "length(text) n_chars")
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "").collect()
    assert sorted((r.doc_id, r.text) for r in kept) == sorted([rows[0], *rows[2:]])


def test_pipeline_packs_every_remaining_document(spark, data_root):
    packed = corpus_pipeline.run(spark, os.path.join(data_root, "sf0.001"))
    assert packed.select("doc_id").distinct().count() > 150


def test_unclosed_tags_and_cells_cost_no_more_than_their_length():
    text = lambda html: main_text.main_text(html, frozenset())
    loop = "if i <n or j <m then "
    assert text(loop * 5_000) == (loop * 5_000).strip()
    _, branches = main_text.page_branches("<table>" + "<tr><td>1<td>2" * 20_000 + "</table>")
    assert sum(len(branch.path) for branch in branches) < 20 * len(branches)
    assert text("<a title='1 > 0' href=x>go</a><dl><dt>a<dd>b<dt>c</dl><p class=\"it's\">d") == "go a b c d"
