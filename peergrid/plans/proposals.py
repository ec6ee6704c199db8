"""New reviewers for submissions that still lack completed reviews.

The students who can take reviews stand in a circle, per assignment.  Each
submission takes the next ones after those of the submission before it, passing
over its owner and its reviewers, so the work is nearly even from the start.
Then students with too many proposals hand some over, many at a time, until no
proposal can go to a student who has at least two fewer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peergrid.operators.cleaning import current_reviews, is_completed, student_roster
from peergrid.operators.running import running_total
from peergrid.session import ensure_checkpoint_dir

SCOPE = ["assignment_id"]


def _skip(taken: Column, n: Column) -> Column:
    """The ``n``-th whole number, from 0, that is not in a sorted list."""
    return F.aggregate(taken, n.cast("long"), lambda at, t: F.when(t <= at, at + 1).otherwise(at))


def _open_submissions(t, reviews: DataFrame, handed_in: DataFrame) -> DataFrame:
    """Submissions with the number of reviews they lack and who can't review them."""
    known = reviews.groupBy(F.col("asset_id").alias("submission_id")).agg(
        F.count_if(is_completed()).alias("done"), F.collect_set("assessor_id").alias("reviewers"))
    wanted = t.assignments.select(F.col("id").alias("assignment_id"), "peer_review_count")
    lacks = (F.col("peer_review_count") - F.coalesce("done", F.lit(0))).cast("long")
    return (handed_in.join(wanted, "assignment_id").join(known, "submission_id", "left").withColumn("lacks", lacks)
            .filter("lacks > 0")
            .select("course_id", "assignment_id", "submission_id", "user_id", "lacks",
                    F.array_union(F.coalesce("reviewers", F.array().cast("array<long>")), F.array("user_id")).alias("barred")))


def _first_proposals(open_: DataFrame, circle: DataFrame) -> DataFrame:
    """assignment_id, submission_id, slot and the student's ``place`` in the
    circle; ``barred`` holds the places that the submission can't have."""
    size = circle.groupBy(*SCOPE).agg(F.count(F.lit(1)).alias("size"))
    barred = (open_.select(*SCOPE, "submission_id", F.explode("barred").alias("student")).join(circle, [*SCOPE, "student"])
              .groupBy(*SCOPE, "submission_id").agg(F.collect_list("place").alias("barred")))
    start = running_total(open_.drop("barred"), SCOPE, "submission_id", F.col("lacks"), "start")
    d = (start.join(size, SCOPE).join(barred, [*SCOPE, "submission_id"], "left")
         .withColumn("barred", F.coalesce("barred", F.array().cast("array<long>")))
         .withColumn("start", F.col("start") % F.col("size"))
         .withColumn("n", F.least("lacks", F.col("size") - F.size("barred"))).filter("n > 0"))
    ahead = F.array_sort(F.transform("barred", lambda b: F.pmod(b - F.col("start"), F.col("size"))))
    slots = F.sequence(F.lit(0).cast("long"), F.col("n") - 1)
    return (d.withColumn("ahead", ahead).select(*SCOPE, "submission_id", "barred", "ahead", "start", "size", F.explode(slots).alias("k"))
            .select(*SCOPE, "submission_id", (F.col("k") + 1).cast("int").alias("slot"), "barred",
                    ((F.col("start") + _skip(F.col("ahead"), F.col("k"))) % F.col("size")).alias("place")))


def _moves(proposals: DataFrame, circle: DataFrame, turn: int) -> DataFrame:
    """Proposals that go to another student: at most one from and one to each.
    Empty only if no proposal can go to someone with at least two fewer."""
    loads = (circle.join(proposals.groupBy(*SCOPE, "place").agg(F.count(F.lit(1)).alias("load")), [*SCOPE, "place"], "left")
             .select(*SCOPE, "place", F.coalesce("load", F.lit(0)).alias("load")))
    lowest = loads.groupBy(*SCOPE).agg(F.min("load").alias("least"), F.max("load").alias("most")).filter("most > least + 1")
    # Students by load: those with at most so many proposals come first.
    ranked = running_total(loads.join(lowest, SCOPE), SCOPE, "place", F.lit(1), "rank", order=["load"])
    fewer = (ranked.groupBy(*SCOPE, "load").agg(F.max("rank").alias("last"))
             .select(*SCOPE, F.col("load").alias("low"), (F.col("last") + 1).alias("n_low")))
    held = proposals.groupBy(*SCOPE, "submission_id").agg(F.collect_list("place").alias("held"))
    givers = ranked.filter(F.col("load") > F.col("least") + 1)
    able = (proposals.join(givers.select(*SCOPE, "place", "load"), [*SCOPE, "place"])
            .join(fewer, SCOPE).filter(F.col("low") <= F.col("load") - 2)
            .groupBy(*SCOPE, "submission_id", "slot", "place", "barred").agg(F.max("n_low").alias("n_low"))
            .join(held, [*SCOPE, "submission_id"]))
    taken = (able.select(*SCOPE, "submission_id", "slot", F.explode(F.array_union("barred", "held")).alias("place"))
             .join(ranked.select(*SCOPE, "place", "rank"), [*SCOPE, "place"])
             .groupBy(*SCOPE, "submission_id", "slot").agg(F.array_sort(F.collect_list("rank")).alias("taken")))
    free = F.col("n_low") - F.size(F.filter("taken", lambda r: r < F.col("n_low")))
    draw = F.pmod(F.xxhash64("submission_id", "slot", F.lit(turn)), F.col("free"))
    drawn = (able.join(taken, [*SCOPE, "submission_id", "slot"]).withColumn("free", free).filter("free > 0")
             .withColumn("rank", _skip(F.col("taken"), draw)))
    one = F.min_by(F.struct("submission_id", "slot", "rank"), F.xxhash64("submission_id", "slot", F.lit(turn + 1)))
    per_giver = drawn.groupBy(*SCOPE, "place").agg(one.alias("m")).select(*SCOPE, "m.*")
    per_taker = per_giver.groupBy(*SCOPE, "rank").agg(F.min(F.struct("submission_id", "slot")).alias("m"))
    return (per_taker.select(*SCOPE, "rank", "m.*").join(ranked.select(*SCOPE, "rank", F.col("place").alias("to")), [*SCOPE, "rank"])
            .select(*SCOPE, "submission_id", "slot", "to"))


def assign_further_reviewers(t) -> DataFrame:
    """Propose reviewers for every submission that lacks completed reviews.

    A submission gets as many different students as it lacks, or all there
    are: students of the course who handed in work to the same assignment, don't
    own the submission and don't review it already.  Within an assignment no
    proposal could go to a student who has at least two fewer.
    """
    ensure_checkpoint_dir(t.spark)
    reviews = current_reviews(t.peer_reviews)
    handed_in = (t.submissions.filter("workflow_state != 'unsubmitted'")
                 .select("course_id", "assignment_id", F.col("id").alias("submission_id"), "user_id"))
    students = student_roster(t.users).select("course_id", F.col("id").alias("user_id"))
    able = handed_in.join(students, ["course_id", "user_id"]).select(*SCOPE, F.col("user_id").alias("student")).distinct()
    circle = running_total(able, SCOPE, "student", F.lit(1), "place").checkpoint()
    open_ = _open_submissions(t, reviews, handed_in).checkpoint()
    proposals = _first_proposals(open_, circle).checkpoint()
    turn = 0
    # Every move evens the load further, so this ends.
    while not (moves := _moves(proposals, circle, turn).checkpoint()).isEmpty():
        proposals = (proposals.join(moves, [*SCOPE, "submission_id", "slot"], "left")
                     .withColumn("place", F.coalesce("to", "place")).drop("to").checkpoint())
        turn += 1
    return (proposals.join(circle, [*SCOPE, "place"]).join(open_, [*SCOPE, "submission_id"])
            .select("course_id", "assignment_id", "submission_id", "slot", "user_id", F.col("student").alias("assessor_id")))
