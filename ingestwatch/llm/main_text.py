"""Main text of web pages by classifying flat text blocks.

A page is cut into blocks of running text at block-level tags.  A decision
tree, trained on a small labelled table with Spark ML, tells main text from
the rest by each block's word count and link density, those of its
neighbours, and the kind of element around it.
"""

from __future__ import annotations

import html
import re

from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession, functions as F

from ingestwatch.llm.common import map_texts
from ingestwatch.sources.tables import read_table

#: Comments, elements whose content is no text, tags, and declarations.
MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(?P<hidden>script|style|noscript|template|title|textarea|select|button|svg|iframe|object)\b
        (?:"[^"]*"|'[^']*'|[^>"'])*+[^>]*> .*? (?:</(?P=hidden)\s*>|\Z)
      | <(?P<end>/?)(?P<tag>[a-z][a-z0-9:-]*)(?P<attributes>(?:"[^"]*"|'[^']*'|[^>"'])*+[^>]*)>
      | <[!?/][^>]*>""", re.S | re.I | re.X)
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font",
          "i", "ins", "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub",
          "sup", "time", "tt", "u", "var", "wbr"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
FURNITURE = {"nav", "footer", "aside", "menu", "dialog", "header"}
#: Names in a class, id or role that hint at text beside the article.  Page builders also give
#: them to elements that hold the article, so the text in these elements is judged by itself.
MARKERS = set("""banner breadcrumb breadcrumbs contentinfo footer header login masthead menu modal nav navbar
    navigation notice notices notification notifications pagination popup promo promos promotion promotions related
    search share sharing sidebar signup social subscribe subscription toolbar widget widgets""".split())
#: Names of comments, adverts and consent notices, which are no article however long they are.
OTHERS = set("""ad ads advert adverts advertisement advertisements comment comments consent cookie cookies disqus
    newsletter replies sponsor sponsors sponsored""".split())
#: Surroundings beside the article, and as what the tree sees them.
BESIDE = {"furniture": "furniture", "unrelated": "furniture"}
#: Parts of a compound name that don't change its meaning, as in site-footer; has-sidebar is no sidebar.
FILLERS = {"area", "bar", "body", "box", "links", "list", "section", "site"}
ATTRIBUTE = re.compile(r"""([^\s"'=/<>]+)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""")

#: Blocks of made-up pages in page order: page, 1 for main text, words, linked words, surroundings.
LABELLED_BLOCKS = """
1 0 7 7 furniture    1 0 9 0 furniture    1 1 11 0 article     1 1 120 3 article    1 1 3 0 article
1 1 64 0 article     1 0 14 2 furniture
2 0 4 4 plain        2 0 5 5 plain        2 1 9 0 plain        2 1 85 2 plain       2 1 140 5 plain
2 1 60 0 plain       2 0 6 6 plain        2 0 8 1 plain
3 0 30 0 furniture   3 1 8 0 article      3 1 2 0 article      3 1 1 0 article      3 1 17 0 article
3 0 6 6 article      3 0 45 0 furniture   3 0 70 0 furniture   3 0 12 3 furniture
4 0 3 3 plain        4 0 6 5 plain        4 0 4 4 plain        4 1 70 1 plain       4 1 12 0 plain
4 1 90 0 plain       4 0 10 9 plain       4 0 12 11 plain      4 0 7 0 plain
5 1 6 0 article      5 1 33 4 article     5 1 210 9 article    5 1 5 0 article      5 1 48 0 article
5 0 9 9 article      5 0 4 4 article      5 0 25 1 furniture
6 0 2 0 furniture    6 0 150 0 furniture  6 1 4 0 article      6 1 300 0 article    6 0 90 2 furniture
7 0 5 0 plain        7 0 3 3 plain        7 0 4 0 plain        7 0 8 8 plain        7 0 6 0 plain
8 1 14 0 article     8 1 1 0 article      8 1 9 2 article      8 1 500 20 article   8 1 2 0 article
8 1 7 3 article      8 1 40 16 article    8 1 12 6 article     8 0 11 10 article    8 1 3 0 article
9 0 9 0 marked       9 1 85 2 marked      9 1 140 5 marked     9 0 12 11 marked     9 1 64 0 marked
9 0 45 0 marked      9 1 300 9 marked     9 0 30 0 marked      9 0 80 74 marked     9 1 60 3 marked
10 0 38 2 marked     10 1 11 0 article    10 1 120 3 article   10 0 8 0 marked      10 1 70 0 article
10 0 25 1 marked     10 0 150 140 marked  10 1 75 1 marked     10 0 3 0 marked
11 0 5 5 plain       11 1 7 0 plain       11 1 90 0 plain      11 1 3 0 plain       11 1 55 0 plain
11 1 12 0 plain      11 1 62 0 plain      11 1 5 0 plain       11 1 110 4 plain     11 0 6 6 plain
12 1 6 0 plain       12 1 52 0 plain      12 1 20 0 plain      12 1 75 2 plain      12 1 4 0 plain
12 1 95 0 plain      12 0 9 7 plain       12 0 5 0 plain
13 0 3 0 plain       13 0 12 0 plain      13 0 6 0 plain       13 0 20 0 plain      13 0 9 1 plain
13 0 15 0 plain      13 0 2 0 plain       13 0 25 0 plain      13 0 7 0 plain       13 0 11 0 plain
14 1 8 0 article     14 1 90 1 article    14 0 35 0 marked
15 1 9 0 plain       15 1 130 2 plain     15 0 28 0 marked
16 1 66 0 article    16 0 14 0 marked     16 1 80 0 article    16 0 40 1 marked
"""
FEATURES = ["words", "links", "words_before", "links_before", "words_after", "links_after", "furniture", "marked",
            "article"]


def marking(attributes: str) -> str:
    """The surroundings that an element's class, id and role name: unrelated, marked or none."""
    found = ""
    for name, *values in ATTRIBUTE.findall(attributes):
        if name.lower() in ("class", "id", "role"):
            for token in "".join(values).lower().split():
                parts = {part for part in re.split("[-_]+", token) if part and not part.isdigit()} - FILLERS
                if parts and parts <= OTHERS:
                    return "unrelated"
                if parts and parts <= MARKERS | OTHERS:
                    found = "marked"
    return found


def text_blocks(page: str) -> list[tuple[str, int, int, str]]:
    """(text, words, linked words, surroundings) of each block of a page, in page order."""
    blocks, parts, linked = [], [], []
    around: list[tuple[str, str]] = [("", "plain")]  # open elements, each with the surroundings it makes

    def close():
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            links = len(html.unescape(" ".join(linked)).split())
            blocks.append((text, text.count(" ") + 1, links, around[-1][1]))
        parts.clear()
        linked.clear()

    in_link, at = 0, 0
    for found in [*MARKUP.finditer(page), None]:
        text = page[at:found.start() if found else len(page)]
        if text:
            parts.append(text)
            if in_link:
                linked.append(text)
        if found is None:
            break
        at, tag = found.end(), (found["tag"] or "").lower()
        if tag == "a":
            in_link = 0 if found["end"] else 1
        if tag == "br":
            parts.append(" ")
        marked = "" if not tag or found["end"] else marking(found["attributes"])
        if not tag or tag == "br" or tag in INLINE and not marked and not any(tag == t for t, _ in around[1:]):
            continue
        close()
        if found["end"]:
            opened = next((i for i in range(len(around) - 1, 0, -1) if around[i][0] == tag), None)
            if opened:
                del around[opened:]
        elif tag not in VOID:
            kind = around[-1][1]
            if tag == "main":
                kind = "article"
            elif kind not in BESIDE and tag not in ("body", "html"):
                if tag in FURNITURE and not (tag == "header" and kind == "article"):
                    kind = "furniture"
                elif marked or tag == "form":  # a form may hold the whole page
                    kind = marked or "marked"
                elif tag == "article":
                    kind = "article"
            if tag not in ("p", "li") or marked:
                around.append((tag, kind))
    close()
    # Where most of the running text is marked, the marks are on what holds the article.
    running = [(words - links, kind) for _, words, links, kind in blocks if kind not in BESIDE]
    if 2 * sum(words for words, kind in running if kind == "marked") > sum(words for words, _ in running):
        blocks = [(*block, "plain" if kind == "marked" else kind) for *block, kind in blocks]
    return blocks


def block_features(blocks: list[tuple[int, int, str]]) -> list[list[float]]:
    """Feature rows of the (words, linked words, surroundings) of a page's blocks."""
    own = [(float(words), links / max(words, 1)) for words, links, _ in blocks]
    none = (0.0, 0.0)
    return [[*now, *before, *after, *(float(BESIDE.get(kind, kind) == k) for k in FEATURES[6:])]
            for now, before, after, (_, _, kind)
            in zip(own, [none, *own], [*own[1:], none], blocks)]


def train_tree(spark: SparkSession, labelled: str = LABELLED_BLOCKS):
    """Decision tree over block features as nested tuples: (feature, threshold, below, above) or 0 or 1."""
    cells = labelled.split()
    pages: dict[str, list] = {}
    for page, label, words, links, kind in zip(*(cells[i::5] for i in range(5)), strict=True):
        pages.setdefault(page, []).append((float(label), int(words), int(links), kind))
    rows = [[block[0], *features] for page in pages.values()
            for block, features in zip(page, block_features([b[1:] for b in page]), strict=True)]
    table = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(
        spark.createDataFrame(rows, ["label", *FEATURES]).coalesce(1))
    model = DecisionTreeClassifier(maxDepth=6, seed=1).fit(table)

    def unfold(node):
        if node.numDescendants() == 0:
            return int(node.prediction())
        return (node.split().featureIndex(), node.split().threshold(),
                unfold(node.leftChild()), unfold(node.rightChild()))

    return unfold(model._java_obj.rootNode())


def decide(tree, features: list[float]) -> int:
    while isinstance(tree, tuple):
        feature, threshold, below, above = tree
        tree = below if features[feature] <= threshold else above
    return tree


def main_text(page: str, tree) -> str:
    """The blocks that the tree takes for main text, joined by single spaces; unrelated ones only count as neighbours."""
    blocks = text_blocks(page)
    chosen = zip(blocks, block_features([b[1:] for b in blocks]), strict=True)
    return " ".join(text for (text, *_, kind), features in chosen if kind != "unrelated" and decide(tree, features))


def extract_main_text(pages: DataFrame, page: str = "html", keep: tuple[str, ...] = ("page_id", "url")) -> DataFrame:
    """The ``keep`` columns of every page with ``text`` and ``n_chars``.

    A null or empty page has an empty text.  Repeated rows give repeated
    results; other columns are ignored.
    """
    tree = train_tree(pages.sparkSession)

    def make():
        return lambda batch: batch.assign(text=[main_text(x, tree) for x in batch["html"]]).drop(columns="html")

    rows = pages.select(*keep, F.coalesce(page, F.lit("")).alias("html"))
    kinds = ", ".join(f"`{name}` {pages.schema[name].dataType.simpleString()}" for name in keep)
    return map_texts(rows, make, f"{kinds}, text string").withColumn("n_chars", F.length("text").cast("long"))


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every stored web page."""
    return extract_main_text(read_table(spark, folder, "pages"))
