"""Jobs over nested records: link-board posts, access policies and image annotations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tidepool.operators.nested import LIKELIHOODS, role_members, tally_likelihoods as tally
from tidepool.plans.registry import job
from tidepool.sources.tables import read_table


@job
def first_preview_url(spark: SparkSession, root: str) -> DataFrame:
    """URL of the first preview image of each distinct post that has one."""
    posts = read_table(spark, root, "posts", ["post_id", "preview"])
    url = F.get("preview.images", F.lit(0))["source"]["url"]
    return posts.select("post_id", url.alias("url")).filter("url IS NOT NULL").dropDuplicates(["post_id"])


FIRST_PREVIEW_URL_SQL = """SELECT DISTINCT post_id, preview.images[1].source.url AS url FROM posts
WHERE preview.images[1].source.url IS NOT NULL"""


@job
def audit_bindings(spark: SparkSession, root: str, role: str = "roles/owner") -> DataFrame:
    """Who holds ``role`` (spelled exactly so) in each project, each member once."""
    policies = read_table(spark, root, "access_policies", ["project_number", "project_id", "bindings"])
    return role_members(policies, role, ["project_number", "project_id"]).distinct()


AUDIT_BINDINGS_SQL = """SELECT DISTINCT project_number, project_id, b.role AS role, m AS member
FROM (SELECT project_number, project_id, unnest(bindings) AS b FROM access_policies), unnest(b.members) AS u(m)
WHERE b.role = 'roles/owner' AND m IS NOT NULL"""


@job
def tally_likelihoods(spark: SparkSession, root: str) -> DataFrame:
    """Per image and emotion, how many faces show it at each likelihood level; images
    without faces count none."""
    faces = (read_table(spark, root, "face_annotations", ["image_id", "faces"]).dropDuplicates(["image_id"])
             .select("image_id", F.inline_outer("faces")))
    emotions = ["joy", "sorrow", "anger", "surprise"]
    return tally(faces.select("image_id", *[F.col(f"{e}Likelihood").alias(e) for e in emotions]), "image_id", emotions, LIKELIHOODS)


TALLY_LIKELIHOODS_SQL = f"""WITH d AS (SELECT image_id, any_value(faces) AS faces FROM face_annotations GROUP BY image_id),
f AS (SELECT image_id, unnest(CASE WHEN len(faces) > 0 THEN faces ELSE [NULL] END) AS f FROM d),
e AS (SELECT image_id, unnest(['joy', 'sorrow', 'anger', 'surprise']) AS attribute,
        unnest([f.joyLikelihood, f.sorrowLikelihood, f.angerLikelihood, f.surpriseLikelihood]) AS level FROM f)
SELECT image_id, attribute, {", ".join(f"count(*) FILTER (WHERE level = '{v}') AS {v.lower()}" for v in LIKELIHOODS)}
FROM e GROUP BY image_id, attribute"""
