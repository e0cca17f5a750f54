"""Extract the main text of web pages with a chain model over their blocks of text.

A linear-chain conditional random field says of each block whether it belongs to the
main text, from the elements around it, its length, its links and its neighbours. It is
trained on composed pages whose labels are known, and the best labels of a page are
found by the Viterbi algorithm.
"""

from __future__ import annotations

from functools import lru_cache
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession, functions as F

from tidepool.llm.page_blocks import Block, blocks_of
from tidepool.llm.page_layouts import MARK, Composer
from tidepool.llm.texts import map_texts
from tidepool.sources.tables import read_table

TRAINING_PAGES = 500
SEED = 7
# Fitting: passes over all pages, step size, and the pull of weights towards zero.
PASSES = 150
RATE = 0.1
DECAY = 0.01


class Chain(NamedTuple):
    """Weights of a block's features for main text, and of the labels of neighbours (before, after)."""

    weights: dict[str, float]
    moves: list[list[float]]


def text_features(block: Block) -> list[str]:
    """Length, share of links, and signs of a sentence or a copyright line."""
    n = len(block.text)
    return ["bias", f"own {block.tag}", f"length {min(n.bit_length(), 9)}", f"links {-(-3 * min(block.link_chars, n) // n)}",
            f"stop {block.text[-1] in '.!?…:;'}", *(["©"] if "©" in block.text else [])]


def fit_chain(pages: list[tuple[list[Block], list[bool]]]) -> Chain:
    """Fit the field to labelled pages by full gradients of its likelihood (Adam steps)."""
    pages = [p for p in pages if p[0]]
    names: dict[str, int] = {}
    size = max(len(blocks) for blocks, _ in pages)
    labels, real = np.zeros((len(pages), size), int), np.zeros((len(pages), size), bool)
    places, features = [], []
    for i, (blocks, main) in enumerate(pages):
        labels[i, :len(blocks)], real[i, :len(blocks)] = main, True
        for k, b in enumerate(blocks):
            for f in [*b.inside, *text_features(b)]:
                places.append(i * size + k)
                features.append(names.setdefault(f, len(names)))
    places, features = np.array(places), np.array(features)
    pairs = real[:, 1:]
    seen = np.array([[((labels[:, :-1] == a) & (labels[:, 1:] == b) & pairs).sum() for b in (0, 1)] for a in (0, 1)])

    values = np.zeros(len(names) + 4)
    mean, spread = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, PASSES + 1):
        unary = np.zeros((len(pages), size, 2))
        unary[:, :, 1] = np.bincount(places, values[:-4][features], len(pages) * size).reshape(len(pages), size)
        moves = values[-4:].reshape(2, 2)
        ahead, behind = np.zeros_like(unary), np.zeros_like(unary)
        ahead[:, 0] = unary[:, 0]
        for t in range(1, size):
            ahead[:, t] = unary[:, t] + np.logaddexp(*(ahead[:, t - 1, a, None] + moves[a] for a in (0, 1)))
        for t in range(size - 2, -1, -1):
            on = np.logaddexp(*(behind[:, t + 1, b, None] + unary[:, t + 1, b, None] + moves[:, b] for b in (0, 1)))
            behind[:, t] = np.where(real[:, t + 1, None], on, 0)
        whole = np.logaddexp(*np.moveaxis(ahead[:, 0] + behind[:, 0], 1, 0))[:, None]
        chance = np.where(real, np.exp(ahead[:, :, 1] + behind[:, :, 1] - whole), 0)
        expected = np.array([[np.exp(np.where(pairs, ahead[:, :-1, a] + moves[a, b] + unary[:, 1:, b] + behind[:, 1:, b] - whole, -np.inf)).sum()
                              for b in (0, 1)] for a in (0, 1)])
        pull = np.append(np.bincount(features, (labels - chance).ravel()[places], len(names)), (seen - expected).ravel()) - DECAY * values
        mean, spread = 0.9 * mean + 0.1 * pull, 0.99 * spread + 0.01 * pull ** 2
        values += RATE * mean / (1 - 0.9 ** step) / (np.sqrt(spread / (1 - 0.99 ** step)) + 1e-8)
    return Chain(dict(zip(names, values[:-4].tolist())), values[-4:].reshape(2, 2).tolist())


def labelled_pages(seed: int, n: int) -> list[tuple[list[Block], list[bool]]]:
    """Blocks of composed pages and whether each is main text."""
    composer = Composer(seed)
    pages = [blocks_of(composer.page()) for _ in range(n)]
    return [([b._replace(text=b.text.replace(MARK, "") or "-") for b in p], [MARK in b.text for b in p]) for p in pages]


@lru_cache(maxsize=1)
def trained_chain() -> Chain:
    return fit_chain(labelled_pages(SEED, TRAINING_PAGES))


def main_blocks(chain: Chain, blocks: list[Block]) -> list[bool]:
    """The likeliest labels of a page's blocks, taken together."""
    weights, ((stay_out, enter), (leave, stay_in)) = chain.weights, chain.moves
    known: dict[frozenset, float] = {}
    out = main = 0.0
    back = []
    for k, block in enumerate(blocks):
        if block.inside not in known:
            known[block.inside] = sum(weights.get(s, 0.0) for s in sorted(block.inside))
        score = known[block.inside] + sum(weights.get(f, 0.0) for f in text_features(block))
        if k == 0:
            main = score
            continue
        back.append((main + leave > out + stay_out, main + stay_in >= out + enter))
        out, main = max(out + stay_out, main + leave), max(out + enter, main + stay_in) + score
    labels = [main > out]
    for from_main in reversed(back):
        labels.append(from_main[labels[-1]])
    return labels[::-1] if blocks else []


def extract_text(pages: DataFrame, id_col: str = "page_id", html_col: str = "html", chain: Chain | None = None) -> DataFrame:
    """Per page its id and main ``text``: the blocks that belong to it, one a line.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles and
    reader comments are left out. Within a block white space becomes single spaces; line
    breaks count as such. Null and empty pages, and pages without main text, give an
    empty text. Repeated rows each get a row; other columns are ignored.
    """
    chain = chain or trained_chain()

    def texts(batch: list[str]) -> list[list[str]]:
        found = []
        for page in batch:
            blocks = blocks_of(page)
            found.append("\n".join(b.text for b, main in zip(blocks, main_blocks(chain, blocks)) if main))
        return [found]

    return map_texts(pages, texts, {"text": "string"}, id_col, html_col)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page, with its address and length."""
    pages = read_table(spark, folder, "pages", ["page_id", "url", "html"])
    found = extract_text(pages.select(F.struct("page_id", "url").alias("page"), "html"), "page")
    return found.select("page.page_id", "page.url", "text", F.char_length("text").cast("bigint").alias("n_chars"))
