"""Executor-side nearest-neighbour matching of the buckets in one score band.

A *bucket* holds the unmatched cases that share a score, all from one arm and ordered by id. Greedy matching always
pairs two unmatched cases that are mutual best matches, regardless of other pairs. Each task therefore matches
those, and defers the buckets whose best match cannot be determined locally.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Iterable, Sequence

MATCH_RUN_SCHEMA = "score long, treatment long, start long, stop long, partner_score long, partner_start long"
BAND_RESULT_SCHEMA = f"{MATCH_RUN_SCHEMA}, ids array<long>, is_tied boolean, shares struct<score long, start long, stop long>"


class ScoreBucket:
    """The unmatched positions ``start`` to ``stop - 1`` at one score, with the case ids of the first few."""

    def __init__(
        self, score: int, treatment: int, start: int, stop: int, ids: Sequence[int]
    ):
        self.score = score
        self.treatment = treatment
        self.start = start
        self.stop = stop
        self.is_deferred = False
        self._ids, self._first_known = ids, start

    def next_id(self) -> int | None:
        """Return the id of the first unmatched case, or ``None`` if it wasn't loaded into this task."""
        offset = self.start - self._first_known
        return self._ids[offset] if offset < len(self._ids) else None

    def free_ids(self) -> Sequence[int]:
        """Return the loaded ids of the cases that are still unmatched."""
        return self._ids[self.start - self._first_known :]

    def places(self) -> dict:
        """Return the bucket's score, arm and position range as a row dict."""
        return {
            "score": self.score,
            "treatment": self.treatment,
            "start": self.start,
            "stop": self.stop,
        }


class ScoreBand:
    """Consecutive buckets in score order. ``outside`` holds, per arm, the nearest bucket scores beyond the band."""

    def __init__(
        self,
        buckets: list[ScoreBucket],
        outside: Sequence[Iterable[int]],
        caliper: int | None,
    ):
        self.piles = {bucket.score: bucket for bucket in buckets}
        self.free_scores = [
            sorted(
                [
                    *outside[arm],
                    *[bucket.score for bucket in buckets if bucket.treatment == arm],
                ]
            )
            for arm in (0, 1)
        ]
        self.caliper = math.inf if caliper is None else caliper

    def nearest_scores(self, bucket: ScoreBucket) -> list[int]:
        """Return the scores of the nearest opposite-arm buckets within the caliper (at most two)."""
        scores = self.free_scores[1 - bucket.treatment]
        index = bisect_left(scores, bucket.score)
        neighbours = scores[max(index - 1, 0) : index + 1]
        min_distance = min(
            [self.caliper, *[abs(score - bucket.score) for score in neighbours]]
        )
        return [
            score for score in neighbours if abs(score - bucket.score) == min_distance
        ]

    def best_partners(self, bucket: ScoreBucket) -> list[ScoreBucket] | None:
        """Return the nearest buckets, best first, or ``None`` if that depends on another band or on ids not loaded."""
        nearest = [self.piles.get(score) for score in self.nearest_scores(bucket)]
        if bucket.is_deferred or None in nearest:
            return None
        if len(nearest) < 2:
            return nearest
        return (
            None
            if any(other.next_id() is None for other in nearest)
            else sorted(nearest, key=ScoreBucket.next_id)
        )

    def pair(self, bucket: ScoreBucket, partner: ScoreBucket, count: int) -> dict:
        """Match the next ``count`` cases of both buckets and return the resulting run."""
        run = dict(
            bucket.places(),
            stop=bucket.start + count,
            partner_score=partner.score,
            partner_start=partner.start,
        )
        for side in (bucket, partner):
            side.start += count
            if side.start == side.stop:
                scores = self.free_scores[side.treatment]
                del scores[bisect_left(scores, side.score)]
        return run

    def settle(self, first: ScoreBucket) -> list[dict]:
        """Match along the nearest-neighbour chain from ``first`` until it is exhausted, unmatchable or deferred."""
        runs, chain = [], [first]
        while chain:
            bucket = chain[-1]
            partners = self.best_partners(bucket) if bucket.start < bucket.stop else []
            reverse_partners = partners and self.best_partners(partners[0])
            if reverse_partners is None:
                for pending in chain:
                    pending.is_deferred = pending.start < pending.stop
                break
            if not partners:
                chain.pop()
            elif reverse_partners[0] is not bucket:
                chain.append(partners[0])
            else:
                # Ties between equidistant buckets are broken by id, one case at a time.
                max_pairs = min(
                    bucket.stop - bucket.start, partners[0].stop - partners[0].start
                )
                runs.append(
                    self.pair(
                        bucket,
                        partners[0],
                        max_pairs if len(partners) == len(reverse_partners) == 1 else 1,
                    )
                )
        return runs

    def pair_off(self) -> list[dict]:
        """Return ``BAND_RESULT_SCHEMA`` rows: the match runs, then the deferred buckets, which have no partner.

        Two buckets equidistant from a third are marked ``is_tied``. If neither has another equally near partner,
        the third's cases can be matched to theirs in id order, and both reference it in ``shares``.
        """
        runs = [run for bucket in self.piles.values() for run in self.settle(bucket)]
        nearest = {
            score: self.nearest_scores(bucket)
            for score, bucket in self.piles.items()
            if bucket.is_deferred
        }
        deferred = {
            score: self.piles[score].places()
            | {"ids": self.piles[score].free_ids(), "is_tied": False}
            for score, partners in nearest.items()
            if partners
        }
        for score, neighbours in nearest.items():
            if len(neighbours) == 2 and all(
                neighbour in deferred for neighbour in neighbours
            ):
                is_unique_nearest = all(
                    nearest[neighbour] == [score] for neighbour in neighbours
                )
                for neighbour in neighbours:
                    deferred[neighbour]["is_tied"] = True
                    if is_unique_nearest:
                        deferred[neighbour]["shares"] = self.piles[score].places()
        return [*runs, *deferred.values()]
