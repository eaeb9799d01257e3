"""Batch recommendations: reach, next skill and career path for many profiles.

An offer fits a profile when the profile holds strictly more of the offer's
vocabulary skills than it lacks (2m > n). Reach only counts such offers: tasks add
up blocks of profiles and offers as arrays. Other scoring never pairs every profile
with every offer:

* Offers are collapsed to patterns: one row per distinct (segment, level,
  feature set) with a weight, so repeated shapes are scored once.
* Patterns are filed under their rarest skills only. To hold half of an offer's n
  skills a profile must hold one of its n - floor(n / 2) + 1 rarest, so hot skills
  seldom bring a pair together. Skill sets are bit masks; a pair is taken at its
  rarest common skill, once, and its match count needs no further shuffle.
* The equi-join runs on (skill, bucket): patterns are spread over buckets by their
  id and each profile skill is repeated once per bucket, which splits a skill that
  many patterns are filed under.
* An offer sharing no skill with a profile (m = 0) never fits; it matters
  only for single-skill offers, where learning that one skill flips it.
  Those are counted per (segment, level, skill) and met by key.
* Market sizes come from per-(segment, level) counts, which are bounded by
  the segment map times nine levels and broadcast.

Adding skill s flips an eligible offer exactly when the offer asks for s and
n - 2m is 0 or 1, so every candidate of every profile is scored by one
explode and one aggregation over the near-miss pairs.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skillscope.functions.text import trim_ws

MIN_LEVEL, MAX_LEVEL = 1, 9


def string_array(values: Sequence[str]) -> Column:
    """A literal array of strings, built as one SQL expression."""
    quoted = ", ".join("'" + v.replace("\\", "\\\\").replace("'", "\\'") + "'" for v in values)
    return F.expr(f"array({quoted})") if values else F.expr("CAST(array() AS ARRAY<STRING>)")


# -- profiles ----------------------------------------------------------------------

def normalised_skills(skills: Column | str) -> Column:
    """Trimmed, upper-cased, distinct and sorted skills; NULL stays NULL."""
    c = F.col(skills) if isinstance(skills, str) else skills
    return F.array_sort(F.array_distinct(F.transform(c, lambda x: F.upper(trim_ws(x)))))


def profile_checks(profiles: DataFrame, vocabulary: Sequence[str], segments: Sequence[str]) -> DataFrame:
    """Every profile with its normalised skills and the first failing check, if any.

    The vocabulary and the segment list are small literal arrays (bounded by
    the feature count and the segment map), evaluated inside the scan.
    """
    vocab, segs = string_array(vocabulary), string_array(segments)
    skills = normalised_skills("skills")
    reason = (
        F.when(F.col("seniority").isNull() | ~F.col("seniority").between(MIN_LEVEL, MAX_LEVEL), "seniority")
        .when(F.col("skills").isNull(), "skills")
        .when(F.exists(F.col("skills_norm"), lambda x: ~F.array_contains(vocab, x)), "unknown_skill")
        .when(F.coalesce(F.exists(F.col("segments"), lambda x: ~F.array_contains(segs, x)), F.lit(False)),
              "unknown_segment")
    )
    return profiles.withColumn("skills_norm", skills).withColumn("reason", reason)


def profile_validation(profiles: DataFrame, vocabulary: Sequence[str], segments: Sequence[str]) -> DataFrame:
    """One row per invalid profile with the first failing check."""
    return profile_checks(profiles, vocabulary, segments).where(F.col("reason").isNotNull()).select(
        "profile_id", "reason"
    )


def valid_profiles(profiles: DataFrame, vocabulary: Sequence[str], segments: Sequence[str]) -> DataFrame:
    """Valid profiles as (profile_id, level, skills, segs); segs NULL means the whole market."""
    segs = F.array_distinct("segments")
    return profile_checks(profiles, vocabulary, segments).where(F.col("reason").isNull()).select(
        "profile_id",
        F.col("seniority").alias("level"),
        F.col("skills_norm").alias("skills"),
        F.when(F.size(segs) > 0, segs).alias("segs"),
    )


# -- offers ------------------------------------------------------------------------

def feature_vectors(market: DataFrame, vocabulary: Sequence[str]) -> DataFrame:
    """Market offers restricted to the sorted vocabulary; absent skills read 0."""
    return market.select(
        "job_id",
        F.array_intersect("skills", string_array(sorted(vocabulary))).alias("features"),
        "seniority",
        "salary_mean",
        "segment",
    )


def offer_patterns(vectors: DataFrame) -> DataFrame:
    """Distinct (segment, level, feature set) shapes with their offer count."""
    return (
        vectors.groupBy("segment", "seniority", "features")
        .agg(F.count(F.lit(1)).alias("weight"))
        .withColumn("n", F.size("features"))
        .withColumn("pattern_id", F.xxhash64("segment", "seniority", "features"))
    )


def _scope_keys(df: DataFrame) -> DataFrame:
    """Each row once under the whole-market key and once under its own segment."""
    whole = df.withColumn("whole", F.lit(True)).withColumn("segment", F.lit(None).cast("string"))
    own = df.where(F.col("segment").isNotNull()).withColumn("whole", F.lit(False))
    return whole.unionByName(own)


def cumulative_by_level(counts: DataFrame, value: str, extra: Sequence[str] = ()) -> DataFrame:
    """Per scope key and level L: the sum of ``value`` over levels <= L.

    Each input row is repeated for the levels from its own up to the top one,
    at most nine rows, then summed.
    """
    keyed = _scope_keys(counts)
    spread = keyed.select(
        "whole", "segment", *extra, value,
        F.explode(F.sequence(F.col("seniority"), F.lit(MAX_LEVEL))).alias("level"),
    )
    return spread.groupBy("whole", "segment", "level", *extra).agg(F.sum(value).alias(value))


def profile_keys(profiles: DataFrame) -> DataFrame:
    """Profiles as scope keys: the whole market, or one row per wanted segment."""
    seg = F.explode_outer(F.col("segs"))
    return profiles.select("profile_id", "level", "skills", "segs", seg.alias("segment")).withColumn(
        "whole", F.col("segs").isNull()
    )


def market_scope(profiles: DataFrame, vectors: DataFrame) -> DataFrame:
    """Market size N and the offers the profile's level allows, per profile.

    Counts per (segment, level) are bounded by the segment map times nine
    levels, so both small tables are broadcast into the profile join.
    """
    counts = vectors.groupBy("segment", "seniority").agg(F.count(F.lit(1)).alias("offers"))
    sizes = _scope_keys(counts).groupBy("whole", "segment").agg(F.sum("offers").alias("size"))
    eligible = cumulative_by_level(counts, "offers")
    keys = profile_keys(profiles)
    on = [keys["whole"] == sizes["whole"], keys["segment"].eqNullSafe(sizes["segment"])]
    with_size = keys.join(F.broadcast(sizes), on, "left").select(
        keys["profile_id"], keys["level"], keys["whole"], keys["segment"], F.coalesce("size", F.lit(0)).alias("size")
    )
    on2 = [with_size["whole"] == eligible["whole"], with_size["segment"].eqNullSafe(eligible["segment"]),
           with_size["level"] == eligible["level"]]
    joined = with_size.join(F.broadcast(eligible), on2, "left")
    return joined.groupBy(with_size["profile_id"]).agg(
        F.sum("size").cast("bigint").alias("market_size"),
        F.coalesce(F.sum("offers"), F.lit(0)).cast("bigint").alias("eligible"),
    )


BITS = 62  # skills per word of a mask; one more bit would overflow
PATTERNS_AT_ONCE, PROFILES_AT_ONCE = 100_000, 50_000  # that meet in one piece of work


def _bits(mask: Column, first: int) -> Column:
    """Numbers of the set bits of a word, counted from ``first``."""
    held = F.filter(F.sequence(F.lit(0), F.lit(BITS - 1)), lambda bit: F.getbit(mask, bit) == 1)
    return F.transform(held, lambda bit: bit + first)


class OfferIndex:
    """The distinct shapes of offers, filed under their rarest skills."""

    def __init__(self, vectors: DataFrame, buckets: int = 8):
        self.buckets = buckets
        patterns = offer_patterns(vectors).persist()
        counts = patterns.select(F.explode("features").alias("skill")).groupBy("skill").count()
        # As many names as the vocabulary has, rarest first.
        self.skills = [row["skill"] for row in counts.orderBy("count", "skill").collect()]
        self.words = [f"word{at}" for at in range(-(-len(self.skills) // BITS))]
        self.patterns = patterns.select("pattern_id", "segment", "seniority", "n", "weight", self._places("features").alias("places"),
                                        *[mask.alias(word) for word, mask in self._masks("features").items()]).persist()
        singles = patterns.where(F.col("n") == 1).select("segment", "seniority", F.col("features")[0].alias("skill"), "weight")
        self.singles = cumulative_by_level(singles, "weight", ["skill"]).persist()

    def _places(self, skills: str) -> Column:
        """Places of the known skills in the order from rare to common."""
        ranked = string_array(self.skills)
        return F.transform(F.array_intersect(ranked, skills), lambda skill: F.array_position(ranked, skill).cast("int") - 1)

    def _masks(self, skills: str) -> dict[str, Column]:
        masks = {}
        for at, word in enumerate(self.words):
            names = self.skills[at * BITS : (at + 1) * BITS]
            bits = F.map_from_arrays(string_array(names), F.array(*[F.lit(1 << bit).cast("long") for bit in range(len(names))]))
            masks[word] = F.aggregate(F.array_intersect(string_array(names), skills), F.lit(0).cast("long"),
                                      lambda mask, skill: mask.bitwiseOR(F.element_at(bits, skill)))
        return masks

    def _eligible(self, profiles: DataFrame, place: Column, filed: Column) -> DataFrame:
        """Profiles beside the eligible patterns that are filed under one of their places, with m.

        Eligible means that the pattern's level is at most the profile's and its segment
        is wanted, or that the profile wants the whole market.
        """
        own = profiles.select("profile_id", "level", "segs", place.alias("place"),
                              *[mask.alias(f"own_{word}") for word, mask in self._masks("skills").items()])
        own = own.withColumn("bucket", F.explode(F.sequence(F.lit(0), F.lit(self.buckets - 1))))
        rows = self.patterns.select("pattern_id", "segment", "seniority", "n", "weight", *self.words, F.explode(filed).alias("place"))
        rows = rows.withColumn("bucket", F.pmod("pattern_id", F.lit(self.buckets)).cast("int"))
        m = F.lit(0)
        for word in self.words:
            m = m + F.bit_count(F.col(word).bitwiseAND(F.col(f"own_{word}")))
        return own.join(rows, ["place", "bucket"]).where(
            (F.col("seniority") <= F.col("level"))
            & (F.col("segs").isNull() | F.coalesce(F.array_contains("segs", F.col("segment")), F.lit(False)))
        ).withColumn("m", m)

    def _missing(self) -> Column:
        """Places of the skills that a pattern asks for and the profile beside it lacks."""
        places = [_bits(F.col(word).bitwiseAND(F.bitwise_not(F.col(f"own_{word}"))), at * BITS) for at, word in enumerate(self.words)]
        return F.concat(*places) if places else F.array().cast("array<int>")

    def _named(self, weights: DataFrame) -> DataFrame:
        summed = weights.groupBy("profile_id", "place").agg(F.sum("weight").alias("weight"))
        return summed.select("profile_id", F.get(string_array(self.skills), F.col("place")).alias("skill"), "weight")

    def pairs(self, profiles: DataFrame, spare: int) -> DataFrame:
        """Eligible (profile, pattern) pairs with m >= 1 and 2m >= n - ``spare``, each once.

        With ``spare`` = -1 these are the offers that fit, with 1 also those that one
        skill opens.
        """
        needed = F.greatest(F.lit(1), F.ceil((F.col("n") - spare) / 2))
        rarest = F.slice("places", 1, (F.col("n") - needed + 1).cast("int"))
        met = self._eligible(profiles, F.explode(self._places("skills")), rarest)
        first = F.lit(True)
        for at, word in enumerate(self.words):
            # No common skill is rarer than the one that the pair met on.
            below = F.least(F.greatest(F.col("place") - at * BITS, F.lit(0)), F.lit(BITS))
            rarer = F.call_function("shiftleft", F.lit(1).cast("long"), below) - 1
            first &= F.col(word).bitwiseAND(F.col(f"own_{word}")).bitwiseAND(rarer) == 0
        return met.where(first & (2 * F.col("m") >= F.col("n") - spare))

    def fits(self, profiles: DataFrame) -> DataFrame:
        """Fitting eligible offers per profile (profiles without any are absent).

        Shares of the profiles meet blocks of the patterns. Such a meeting gives one number
        per profile, so no pair of a profile and a pattern ever becomes a row.
        """
        words, spare = self.words, BITS
        kind = np.min_scalar_type(len(self.skills) + 1)
        asking = self.patterns.where("n > 0 and seniority is not null")
        blocks = -(-asking.count() // PATTERNS_AT_ONCE) or 1
        tasks = 4 * profiles.sparkSession.sparkContext.defaultParallelism
        shares = max(-(-profiles.count() // PROFILES_AT_ONCE), -(-tasks // blocks))

        def bits(rows: pd.DataFrame, names: list[str]) -> np.ndarray:
            """Whether each row has each skill, in the order of the masks."""
            masks = np.ascontiguousarray(rows[names].to_numpy(np.int64)).view(np.uint8).reshape(len(rows), len(names), 8)
            return np.unpackbits(masks, axis=2, bitorder="little")[:, :, :spare].reshape(len(rows), -1)

        def tally(own: pd.DataFrame, met: pd.DataFrame) -> pd.DataFrame:
            if own.empty or met.empty:
                return pd.DataFrame({"id": [], "fits": []}, dtype=object)
            # A profile's level admits the first patterns only.
            met = met.sort_values("seniority")
            ends = np.searchsorted(met["seniority"].to_numpy(), own["level"].to_numpy(), side="right")
            asked = np.ascontiguousarray(bits(met, words).T).astype(kind, copy=False)
            needed, weight = (met["n"].to_numpy() // 2 + 1).astype(kind), met["weight"].to_numpy()
            segment, names = pd.factorize(met["segment"])
            held, common, found = bits(own, [f"own_{word}" for word in words]), np.empty(len(met), kind), []
            for skills, end, segs in zip(held, ends, own["segs"]):
                m = common[:end]
                m.fill(0)
                for skill in np.flatnonzero(skills):
                    m += asked[skill, :end]
                fitting = np.flatnonzero(m >= needed[:end])
                if segs is not None:
                    wanted = np.array([*[name in segs for name in names], False])  # the last one is for no segment
                    fitting = fitting[wanted[segment[fitting]]]
                found.append(weight[fitting].sum())
            some = np.flatnonzero(found)
            return pd.DataFrame({"id": pd.Series(own["id"].to_numpy(object)[some], dtype=object), "fits": np.array(found)[some]})

        # Ids pass through Python as text, since a column with nulls would turn into floating-point numbers.
        own = profiles.select(F.col("profile_id").cast("string").alias("id"), "level", "segs",
                              F.pmod(F.xxhash64("profile_id"), F.lit(shares)).cast("int").alias("share"),
                              *[mask.alias(f"own_{word}") for word, mask in self._masks("skills").items()])
        own = own.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
        met = asking.select("segment", "seniority", "n", "weight", *words, F.pmod("pattern_id", F.lit(blocks)).cast("int").alias("block"),
                            F.explode(F.sequence(F.lit(0), F.lit(shares - 1))).alias("share"))
        keys = ["share", "block"]
        sides = [side.repartition(tasks, *keys).groupBy(*keys) for side in (own, met)]
        found = sides[0].cogroup(sides[1]).applyInPandas(tally, "id string, fits long")
        return found.groupBy(F.col("id").cast(profiles.schema["profile_id"].dataType).alias("profile_id")).agg(F.sum("fits").alias("fits"))

    def flips(self, profiles: DataFrame) -> DataFrame:
        """Per profile and unheld skill: eligible offers that adding the skill makes fit.

        Offers that share a skill with the profile come from the near misses, offers of
        one skill that it lacks from their counts.
        """
        near = self.pairs(profiles, 1).where(2 * F.col("m") <= F.col("n"))
        named = self._named(near.select("profile_id", "weight", F.explode(self._missing()).alias("place")))
        keys, counts = profile_keys(profiles), self.singles
        on = [keys["whole"] == counts["whole"], keys["segment"].eqNullSafe(counts["segment"]), keys["level"] == counts["level"]]
        lone = keys.join(F.broadcast(counts), on).where(~F.array_contains("skills", F.col("skill")))
        rows = named.unionByName(lone.select("profile_id", "skill", "weight"))
        return rows.groupBy("profile_id", "skill").agg(F.sum("weight").cast("bigint").alias("offers_gained"))


    def flips_moved(self, picks: DataFrame) -> DataFrame:
        """How ``flips`` of the other skills change when each profile adds its ``pick`` to ``skills``.

        Only patterns that ask for the pick change: those that were one skill short fit
        now, and others come to be one skill short.
        """
        place = F.array_position(string_array(self.skills), F.col("pick")).cast("int") - 1
        met = self._eligible(picks, place, F.col("places"))
        short = lambda m: (F.col("n") - 2 * m).isin(0, 1).cast("int")
        met = met.withColumn("change", short(F.col("m") + 1) - short(F.col("m"))).where("change <> 0")
        left = met.select("profile_id", (F.col("weight") * F.col("change")).alias("weight"), F.col("place").alias("picked"),
                          F.explode(self._missing()).alias("place"))
        return self._named(left.where("place <> picked")).withColumnRenamed("weight", "offers_gained")


def reach(profiles: DataFrame, vectors: DataFrame, buckets: int = 8, index: OfferIndex | None = None) -> DataFrame:
    """Market size, fitting offers and reach = fits / N (NULL for an empty market)."""
    scope = market_scope(profiles, vectors)
    fitted = (index or OfferIndex(vectors, buckets)).fits(profiles)
    return scope.join(fitted, "profile_id", "left").select(
        "profile_id",
        "market_size",
        F.coalesce("fits", F.lit(0)).cast("bigint").alias("fits"),
        F.when(F.col("market_size") > 0, F.coalesce("fits", F.lit(0)) / F.col("market_size")).alias("reach"),
    )


def next_skill(profiles: DataFrame, vectors: DataFrame, buckets: int = 8, index: OfferIndex | None = None) -> DataFrame:
    """Every skill whose addition raises a profile's reach, best first.

    Columns: profile_id, rank, skill, reach_after, gain, offers_gained.
    """
    index = index or OfferIndex(vectors, buckets)
    base = reach(profiles, vectors, index=index).where(F.col("market_size") > 0)
    flips = index.flips(profiles).where(F.col("offers_gained") > 0)
    scored = flips.join(base, "profile_id").select(
        "profile_id",
        "skill",
        ((F.col("fits") + F.col("offers_gained")) / F.col("market_size")).alias("reach_after"),
        (F.col("offers_gained") / F.col("market_size")).alias("gain"),
        "offers_gained",
    )
    from pyspark.sql import Window

    w = Window.partitionBy("profile_id").orderBy(F.col("reach_after").desc(), F.col("skill").asc())
    return scored.withColumn("rank", F.row_number().over(w)).select(
        "profile_id", "rank", "skill", "reach_after", "gain", "offers_gained"
    )


# Shapes of offers that each task may hold at once, about 150 bytes each.
SHAPES_IN_TASK = 1_000_000

STEP_COLUMNS = "profile_id bigint, step int, skill string, fits bigint, gained bigint, market_size bigint"


def _steps_in_tasks(state: DataFrame, index: OfferIndex, vocabulary: Sequence[str], steps: int) -> DataFrame:
    """The added skills of each profile, found by tasks that hold all shapes of offers."""
    rows = index.patterns.select("segment", "seniority", "n", "weight", "places").toPandas()
    names = sorted({*vocabulary, *index.skills})
    offered = np.array([name in set(vocabulary) for name in names])
    place = {name: at for at, name in enumerate(names)}
    asks = np.zeros((len(rows), len(names)), np.uint8)
    for row, places in enumerate(rows["places"]):
        asks[row, [place[index.skills[at]] for at in places]] = 1
    segment, level, size, weight = (rows[c].to_numpy() for c in ("segment", "seniority", "n", "weight"))

    def short(left: np.ndarray) -> np.ndarray:
        """Whether one more skill opens shapes, by skills asked for less twice those held."""
        return (left == 0) | (left == 1)

    def walk(profile, asking: list[np.ndarray]) -> list[tuple]:
        eligible = (level <= profile.level) & (size > 0)
        if profile.segs is not None:
            eligible &= np.isin(segment.astype(str), list(profile.segs))
        offers, left = np.where(eligible, weight, 0).astype(float), size.astype(np.int32)
        held = np.isin(names, list(profile.skills))
        for skill in np.flatnonzero(held):
            left[asking[skill]] -= 2
        near = np.flatnonzero(short(left) & eligible)
        opened, fits, found = offers[near] @ asks[near], profile.fits, []
        for step in range(1, steps + 1):
            gained = np.where(held | ~offered, -1, opened)
            pick = int(gained.argmax())
            if gained[pick] < 0 or fits + gained[pick] == 0:
                break
            fits += int(gained[pick])
            held[pick] = True
            found.append((profile.profile_id, step, names[pick], fits, int(gained[pick]), profile.market_size))
            # Only shapes that ask for the added skill change.
            changed = asking[pick]
            before = left[changed]
            left[changed] = before - 2
            change = short(before - 2).astype(int) - short(before)
            moved = np.flatnonzero(change * offers[changed])
            opened = opened + (offers[changed[moved]] * change[moved]) @ asks[changed[moved]]
        return found

    def walk_all(batches):
        asking = [np.flatnonzero(column).astype(np.int32) for column in asks.T]
        for batch in batches:
            yield pd.DataFrame([row for profile in batch.itertuples() for row in walk(profile, asking)], columns=columns)

    columns = [column.split()[0] for column in STEP_COLUMNS.split(", ")]
    return state.repartition(state.sparkSession.sparkContext.defaultParallelism).mapInPandas(walk_all, STEP_COLUMNS)


def _steps_together(state: DataFrame, index: OfferIndex, vocabulary: Sequence[str], steps: int) -> DataFrame:
    """The added skills of each profile; all profiles advance together, however many shapes there are.

    The per-profile state is checkpointed to the shared checkpoint folder after each
    step, so the plan stays short and a lost executor recomputes one step only.
    """
    vocab = string_array(sorted(vocabulary))
    added = state.sparkSession.createDataFrame([], STEP_COLUMNS)
    flips = index.flips(state).checkpoint()
    for step in range(1, steps + 1):
        best = flips.where(F.col("offers_gained") > 0).groupBy("profile_id").agg(
            F.min_by(F.col("skill"), F.struct(-F.col("offers_gained"), F.col("skill"))).alias("best"),
            F.max("offers_gained").alias("best_gain"),
        )
        picked = state.join(best, "profile_id", "left").select(
            "profile_id", "level", "segs", "market_size", "skills", "fits", F.coalesce("best_gain", F.lit(0)).alias("gained"),
            F.coalesce("best", F.array_min(F.array_except(vocab, "skills"))).alias("pick"),
        )
        picked = picked.withColumn("fits", F.col("fits") + F.col("gained")).where(F.col("pick").isNotNull() & (F.col("fits") > 0)).checkpoint()
        added = added.unionByName(picked.select("profile_id", F.lit(step).alias("step"), F.col("pick").alias("skill"), "fits", "gained", "market_size"))
        if step == steps or picked.isEmpty():
            break
        kept = flips.join(picked.select("profile_id", "pick"), "profile_id").where(F.col("skill") != F.col("pick"))
        moved = kept.select("profile_id", "skill", "offers_gained").unionByName(index.flips_moved(picked))
        flips = moved.groupBy("profile_id", "skill").agg(F.sum("offers_gained").alias("offers_gained")).checkpoint()
        state = picked.withColumn("skills", F.array_sort(F.array_union("skills", F.array("pick"))))
    return added


def career_path(spark: SparkSession, profiles: DataFrame, vectors: DataFrame, vocabulary: Sequence[str],
                steps: int = 30, buckets: int = 8, shapes_in_task: int = SHAPES_IN_TASK,
                index: OfferIndex | None = None) -> DataFrame:
    """Greedy paths: at each step add the skill giving the highest reach.

    Ties go to the smallest name; when no skill raises reach, the smallest unheld
    skill is added at zero gain. A profile stops after ``steps`` additions, when no
    vocabulary skill is left, or when the best reach is zero. While the market has at
    most ``shapes_in_task`` different shapes of offers, each task walks its own
    profiles' paths; beyond that all profiles take each step together. Both give the
    same paths.
    """
    index = index or OfferIndex(vectors, buckets)
    start = reach(profiles, vectors, index=index).join(profiles, "profile_id").select(
        "profile_id", "level", "segs", "skills", "market_size", "fits"
    )
    start = start.checkpoint()
    first = start.select(
        "profile_id", F.lit(0).alias("step"), F.posexplode("skills").alias("pos", "skill"),
        F.when(F.col("market_size") > 0, F.col("fits") / F.col("market_size")).alias("reach"),
        F.lit(0.0).alias("gain"),
    ).select("profile_id", "step", "pos", "skill", "reach", F.when(F.col("reach").isNotNull(), F.col("gain"))
             .alias("gain"))
    state = start.where(F.col("market_size") > 0)
    walk = _steps_in_tasks if index.patterns.count() <= shapes_in_task else _steps_together
    rows = first.unionByName(walk(state, index, vocabulary, steps).select(
        "profile_id", "step", F.lit(0).alias("pos"), "skill",
        (F.col("fits") / F.col("market_size")).alias("reach"), (F.col("gained") / F.col("market_size")).alias("gain"),
    ))
    from pyspark.sql import Window

    w = Window.partitionBy("profile_id").orderBy("step", "pos")
    return rows.withColumn("seq", F.row_number().over(w)).select("profile_id", "seq", "step", "skill", "reach", "gain")


# -- salary-backed recommendations -------------------------------------------------------------

def _predict(model, rows: DataFrame) -> DataFrame:
    """Model prediction for rows holding ``features`` (skills) and ``seniority``."""
    from skillscope.operators.models import predict

    return predict(model, rows)


def expected_salary(profiles: DataFrame, model) -> DataFrame:
    """Predicted salary of each profile from its level and skills, to 2 places."""
    rows = profiles.select("profile_id", F.col("skills").alias("features"), F.col("level").alias("seniority"))
    return _predict(model, rows).select("profile_id", F.round("prediction", 2).alias("expected_salary"))


def profile_summary(profiles: DataFrame, vectors: DataFrame, model, buckets: int = 8,
                    index: OfferIndex | None = None) -> DataFrame:
    """Level, skills, starting reach and expected salary of each profile."""
    r = reach(profiles, vectors, buckets, index).select("profile_id", "reach")
    pay = expected_salary(profiles, model)
    return profiles.select("profile_id", F.col("level").alias("seniority"), "skills").join(
        r, "profile_id", "left").join(pay, "profile_id", "left").select(
        "profile_id", "seniority", "skills", "reach", "expected_salary")


def with_salary_after(suggestions: DataFrame, profiles: DataFrame, model) -> DataFrame:
    """Adds the predicted salary with each suggested skill added to the profile."""
    rows = suggestions.join(profiles.select("profile_id", "level", "skills"), "profile_id").select(
        "profile_id", "rank", "skill", "reach_after", "gain", "offers_gained",
        F.array_sort(F.array_union("skills", F.array("skill"))).alias("features"),
        F.col("level").alias("seniority"),
    )
    return _predict(model, rows).select(
        "profile_id", "rank", "skill", "reach_after", "gain", "offers_gained",
        F.round("prediction", 2).alias("expected_salary"),
    )


def skill_salary_impact(profiles: DataFrame, vocabulary: Sequence[str], model) -> DataFrame:
    """Predicted salary of each vocabulary skill held alone, at each profile's level.

    Predictions are made once per (level, skill) -- nine levels times the
    vocabulary -- and joined back to the profiles by level.
    """
    vocab = string_array(sorted(vocabulary))
    levels = profiles.select(F.col("level").alias("seniority")).distinct()
    grid = levels.select("seniority", F.explode(vocab).alias("skill"))
    scored = _predict(model, grid.withColumn("features", F.array("skill"))).select(
        F.col("seniority").alias("level"), "skill", F.round("prediction", 2).alias("expected_salary"))
    return profiles.select("profile_id", "level").join(F.broadcast(scored), "level").select(
        "profile_id", "skill", "expected_salary")


def _unit(*cols: Column) -> Column:
    """A number strictly between 0 and 1 from a hash of the columns."""
    h = F.pmod(F.xxhash64(*cols), F.lit(1 << 52)).cast("double")
    return (h + F.lit(0.5)) / F.lit(float(1 << 52))


def uniform_bundles(spark: SparkSession, vocabulary: Sequence[str], k: int = 3, n: int = 100,
                    seed: int = 0) -> DataFrame:
    """n draws of k distinct vocabulary skills, each k-subset equally likely.

    Each (draw, skill) gets a hashed uniform key; the k smallest keys of a
    draw form its bundle. Draws are independent and repeat across runs only
    through the seed.
    """
    vocab = string_array(sorted(vocabulary))
    draws = spark.range(1, n + 1).select(F.col("id").cast("int").alias("draw"))
    keyed = draws.select("draw", F.explode(vocab).alias("skill")).withColumn(
        "u", _unit(F.lit(seed), F.col("draw"), F.col("skill")))
    picked = keyed.groupBy("draw").agg(F.sort_array(F.collect_list(F.struct("u", "skill"))).alias("_s"))
    return picked.select("draw", F.array_sort(F.transform(F.slice("_s", 1, k), lambda x: x["skill"])).alias(
        "bundle"))


def weighted_bundles(profiles: DataFrame, impact: DataFrame, k: int = 3, n: int = 100, seed: int = 0,
                     must_have: str = "skills") -> DataFrame:
    """Distinct k-skill bundles outside a profile's skills, drawn in proportion to salary.

    Weighted sampling without replacement: each (profile, draw, skill) gets
    key -ln(u) / weight with a hashed uniform u, and the k smallest keys form
    the draw's bundle (same law as redrawing on repeats). A profile's candidates
    are bounded by the vocabulary, so they lie in one row that makes all its draws.
    """
    cand = impact.where(F.col("expected_salary") > 0).join(
        profiles.select("profile_id", F.col(must_have).alias("_held")), "profile_id"
    ).where(~F.array_contains(F.col("_held"), F.col("skill")))
    rows = cand.groupBy("profile_id").agg(F.collect_list(F.struct("skill", "expected_salary")).alias("_cand"))
    draws = rows.where(F.size("_cand") >= k).withColumn("draw", F.explode(F.sequence(F.lit(1), F.lit(n))))
    key = lambda c: -F.log(_unit(F.lit(seed), F.col("profile_id"), F.col("draw"), c["skill"])) / c["expected_salary"]
    keyed = F.transform("_cand", lambda c: F.struct(key(c).alias("key"), c["skill"].alias("skill")))
    picked = draws.select("profile_id", "draw", F.sort_array(keyed).alias("_s"))
    bundles = picked.select(
        "profile_id", F.array_sort(F.transform(F.slice("_s", 1, k), lambda x: x["skill"])).alias("bundle"),
        "draw")
    return bundles.groupBy("profile_id", "bundle").agg(F.min("draw").alias("first_draw"))


def rank_bundles(profiles: DataFrame, bundles: DataFrame, vectors: DataFrame, model,
                 buckets: int = 8) -> DataFrame:
    """Each profile's skills plus a bundle, scored by predicted salary x reach, best first.

    Every (profile, bundle) becomes a profile of its own, so reach is scored
    by the same join as for real profiles.
    """
    extended = bundles.join(profiles, "profile_id").select(
        F.xxhash64("profile_id", "bundle").alias("bundle_key"), "profile_id", "bundle", "level", "segs",
        F.array_sort(F.array_union("skills", "bundle")).alias("skills"),
    ).persist()
    as_profiles = extended.select(F.col("bundle_key").alias("profile_id"), "level", "skills", "segs")
    r = reach(as_profiles, vectors, buckets).select(F.col("profile_id").alias("bundle_key"), "reach")
    pay = expected_salary(as_profiles, model).select(F.col("profile_id").alias("bundle_key"), "expected_salary")
    scored = extended.join(r, "bundle_key").join(pay, "bundle_key").withColumn(
        "value_potential", F.col("expected_salary") * F.col("reach"))
    from pyspark.sql import Window

    w = Window.partitionBy("profile_id").orderBy(F.col("value_potential").desc_nulls_last(),
                                                 F.array_join("bundle", ",").asc())
    return scored.withColumn("rank", F.row_number().over(w)).select(
        "profile_id", "rank", "bundle", "expected_salary", "reach", "value_potential")
