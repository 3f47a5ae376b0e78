"""A per-shard inverted index with block-max WAND search (Ding and Suel, SIGIR 2011).

Posting lists are split at the same document numbers so that their blocks align (Dimopoulos et al., WSDM 2013), which
lets each check that WAND makes while advancing its cursors be vectorized over many documents:

1. A block is skipped if the sum of its maxima over the query's lists is below the threshold.
2. The lowest-impact (non-essential) lists cannot reach it together, so pivots come only from the essential lists.
3. A pivot is looked up in the non-essential lists only if their block maxima could raise its score to the threshold.

A query's initial threshold comes from other shards, or else from its highest-impact list. It rises as hits are
found, and pivots are evaluated in descending order of their upper bounds to raise it early.
"""

import numpy as np
import pyarrow as pa

from rainshed.llm.arrays import concat_ranges, run_starts
from rainshed.llm.words import Words

# Impacts are quantized to this step. Sums are then exact in any order, so identical texts tie across shards.
IMPACT_STEP = 2.0**-30
_BLOCK_BITS = 6
# Non-essential lists may add up to this fraction of the threshold. Any value below 1 gives exact results, but near 1
# almost all documents are pivots, and looking them up costs more than scanning the lists.
_WEAK_SHARE = 0.3
# Block pruning skips nothing once a query's upper bound is this multiple of the threshold, as with long queries.
_REACH_OF_ALL_BLOCKS = 4


class TopKHits:
    """Collects the top ``k`` hits, by descending score then ascending id, that rank at or above a given floor."""

    def __init__(self, k: int, floor_score: float, floor_id: int):
        self.k = k
        self._floor_score = floor_score
        self._floor_id = floor_id
        self.ids = np.empty(0, np.int64)
        self.scores = np.empty(0)
        self.threshold = max(floor_score, IMPACT_STEP)

    def add(self, ids: np.ndarray, scores: np.ndarray) -> None:
        is_competitive = (scores >= self.threshold) & (
            (scores > self._floor_score) | (ids <= self._floor_id)
        )
        if is_competitive.any():
            ids = np.append(self.ids, ids[is_competitive])
            scores = np.append(self.scores, scores[is_competitive])
            top_indices = np.lexsort((ids, -scores))[: self.k]
            self.ids, self.scores = ids[top_indices], scores[top_indices]
            if len(top_indices) == self.k:
                self.threshold = self.scores[-1]


def _dictionary_encode_words(
    texts: pa.Array,
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct terms, the word count of each text, and the term id of each word."""
    words = Words(texts, lower=True)
    encoded = words.to_arrow().dictionary_encode()
    return encoded.dictionary, words.counts(), encoded.indices.to_numpy()


class ShardIndex:
    """An inverted index over ``terms``. Documents are numbered in length order, which tightens the block maxima."""

    def __init__(
        self,
        ids: np.ndarray,
        texts: pa.Array,
        k1: float,
        b: float,
        avg_doc_length: float,
    ):
        self.terms, doc_lengths, term_ids = _dictionary_encode_words(texts)
        length_order = np.argsort(doc_lengths, kind="stable")
        self._ids = ids[length_order]
        doc_numbers = np.repeat(np.argsort(length_order), doc_lengths)
        self._postings, frequencies = np.unique(
            term_ids.astype(np.int64) << 32 | doc_numbers, return_counts=True
        )
        self._documents = self._postings & 0xFFFFFFFF
        length_norms = k1 * (1 - b + b * doc_lengths[length_order] / avg_doc_length)
        self._saturations = (
            frequencies * (k1 + 1) / (frequencies + length_norms[self._documents])
        )

        # An entry is the slice of a posting list that falls within one block.
        self._entry_starts = run_starts(self._postings >> _BLOCK_BITS)
        self._entry_sizes = np.diff(self._entry_starts, append=len(self._postings))
        self._entry_blocks = self._documents[self._entry_starts] >> _BLOCK_BITS
        self._first_entries = run_starts(self._postings[self._entry_starts] >> 32)
        self._entry_counts = np.diff(
            self._first_entries, append=len(self._entry_starts)
        )
        self._list_starts = self._entry_starts[self._first_entries]
        self._list_sizes = np.diff(self._list_starts, append=len(self._postings))
        self._blocks = (len(ids) >> _BLOCK_BITS) + 1
        self.evaluated = 0

    def weigh(self, idf: np.ndarray) -> None:
        """Compute the impacts and their maxima from each term's corpus-wide inverse document frequency."""
        self._impacts = (
            np.ceil(idf[self._postings >> 32] * self._saturations / IMPACT_STEP)
            * IMPACT_STEP
        )
        self._entry_maxima = np.maximum.reduceat(self._impacts, self._entry_starts)
        self._list_maxima = np.maximum.reduceat(self._entry_maxima, self._first_entries)

    def search(self, term_ids: np.ndarray, top_k: TopKHits) -> None:
        """Search for the query given by ``term_ids`` and add every competitive document to ``top_k``."""
        term_ids = term_ids[self._list_maxima[term_ids].argsort()]
        cumulative_bounds = self._list_maxima[term_ids].cumsum()
        if not len(term_ids) or cumulative_bounds[-1] < top_k.threshold:
            return
        if top_k.threshold == IMPACT_STEP:
            top_k.threshold = self._first_threshold(term_ids, top_k.k)
        split = cumulative_bounds.searchsorted(_WEAK_SHARE * top_k.threshold)
        non_essential = term_ids[:split]
        essential = term_ids[split:]
        if cumulative_bounds[-1] < _REACH_OF_ALL_BLOCKS * top_k.threshold:
            entries = self._entries(essential)
            entries = entries[
                (self._block_bounds(term_ids) >= top_k.threshold)[
                    self._entry_blocks[entries]
                ]
            ]
            postings = concat_ranges(
                self._entry_starts[entries], self._entry_sizes[entries]
            )
        else:
            postings = concat_ranges(
                self._list_starts[essential], self._list_sizes[essential]
            )

        scores = np.bincount(
            self._documents.take(postings),
            self._impacts.take(postings),
            self._blocks << _BLOCK_BITS,
        )
        bounds = scores + self._block_bounds(non_essential).repeat(1 << _BLOCK_BITS)
        [pivots] = (bounds >= top_k.threshold).nonzero()
        self._evaluate(
            pivots[(-bounds[pivots]).argsort()], scores, bounds, non_essential, top_k
        )

    def _first_threshold(self, term_ids: np.ndarray, k: int) -> float:
        """Return a lower bound on the k-th best score: the k-th largest impact in the last list with at least k."""
        for term_id in term_ids[self._list_sizes[term_ids] >= k][-1:]:
            return np.partition(
                self._impacts[self._list_starts[term_id] :][
                    : self._list_sizes[term_id]
                ],
                -k,
            )[-k]
        return IMPACT_STEP

    def _entries(self, term_ids: np.ndarray) -> np.ndarray:
        return concat_ranges(
            self._first_entries[term_ids], self._entry_counts[term_ids]
        )

    def _block_bounds(self, term_ids: np.ndarray) -> np.ndarray:
        """Return a per-block upper bound on what these terms contribute to a document's score."""
        entries = self._entries(term_ids)
        return np.bincount(
            self._entry_blocks[entries], self._entry_maxima[entries], self._blocks
        )

    def _evaluate(
        self,
        pivots: np.ndarray,
        scores: np.ndarray,
        bounds: np.ndarray,
        non_essential: np.ndarray,
        top_k: TopKHits,
    ) -> None:
        batch_size = top_k.k
        while len(pivots):
            batch = pivots[:batch_size]
            pivots = pivots[batch_size:]
            batch_size = 4 * batch_size
            lookup_keys = non_essential[:, None] << 32 | batch
            positions = np.minimum(
                np.searchsorted(self._postings, lookup_keys), len(self._postings) - 1
            )
            non_essential_impacts = self._impacts[positions] * (
                self._postings[positions] == lookup_keys
            )
            top_k.add(
                self._ids[batch], scores[batch] + non_essential_impacts.sum(axis=0)
            )
            self.evaluated += len(batch)
            pivots = pivots[bounds[pivots] >= top_k.threshold]
