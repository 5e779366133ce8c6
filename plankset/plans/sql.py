"""Reference SQL shared by the plans' own checks: the current and validated objects.

Each plan module states, next to its jobs, SQL over the archive's tables (registered as views under
their names) that computes the same rows; the test suite runs it in DuckDB and compares.
"""

CURRENT_OBJECTS_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (
           PARTITION BY objid ORDER BY classif_when DESC NULLS LAST, landed_at DESC NULLS LAST) AS rn
  FROM plankton_objects)
WHERE rn = 1
"""

VALIDATED_OBJECTS_SQL = f"SELECT * FROM ({CURRENT_OBJECTS_SQL}) WHERE status = 'V'"

TAXON_LINEAGES_SQL = """
SELECT taxon_id, '/' || array_to_string(list_reverse(lineage_names), '/') AS lineage FROM taxa
"""

EXTRACTION_SQL = f"""
SELECT o.objid, o.taxon_id, o.taxon_name, o.file_name, o.lat, o.lon,
       o.fre_area, o.fre_mean, o.fre_stddev, o.fre_major, o.fre_minor, o.fre_perim, o.fre_circ,
       o.fre_feret, o.fre_x, o.fre_y, o.fre_bx, o.fre_by, o.fre_xstart, o.fre_ystart, o.fre_tag,
       l.lineage
FROM ({VALIDATED_OBJECTS_SQL}) o LEFT JOIN ({TAXON_LINEAGES_SQL}) l USING (taxon_id)
"""

# Class of each taxon id at level1: trimmed; null, empty, 'NA' or a repeated id mean unassigned.
CLASS_MAP_SQL = """
SELECT id AS taxon_id, max(CASE WHEN trim(level1) IN ('', 'NA') THEN NULL ELSE trim(level1) END) AS taxon
FROM taxon_groups GROUP BY id HAVING count(*) = 1
"""

ASSIGNED_OBJECTS_SQL = f"""
SELECT v.objid, v.taxon_id, c.taxon
FROM ({VALIDATED_OBJECTS_SQL}) v JOIN ({CLASS_MAP_SQL}) c USING (taxon_id)
WHERE c.taxon IS NOT NULL
"""

# Lineage of each class: longest common segment prefix of its members' lineages, then made to end
# in the class name. The prefix depth is found by brute force: the deepest k at which every member
# is at least k segments long and all members agree on their first k segments.
CLASS_LINEAGE_SQL = f"""
WITH members AS (
  SELECT DISTINCT a.taxon, string_split(l.lineage, '/') AS seg
  FROM ({ASSIGNED_OBJECTS_SQL}) a JOIN ({TAXON_LINEAGES_SQL}) l USING (taxon_id)
  WHERE l.lineage IS NOT NULL),
sizes AS (SELECT taxon, count(*) AS n FROM members GROUP BY taxon),
ks AS (SELECT taxon, seg, unnest(range(0, len(seg) + 1)) AS k FROM members),
agree AS (
  SELECT taxon, k, count(*) AS n, count(DISTINCT array_to_string(seg[1:k], chr(1))) AS nd
  FROM ks GROUP BY taxon, k),
depth AS (
  SELECT taxon, max(k) AS k FROM agree JOIN sizes USING (taxon, n) WHERE nd = 1 GROUP BY taxon),
common AS (
  SELECT d.taxon,
         CASE WHEN d.k <= 1 THEN '/' ELSE array_to_string((min(m.seg))[1:d.k], '/') END AS common
  FROM depth d JOIN members m USING (taxon) GROUP BY d.taxon, d.k),
classes AS (SELECT DISTINCT taxon FROM ({ASSIGNED_OBJECTS_SQL})),
rebuilt AS (
  SELECT c.taxon, m.common,
         CASE WHEN regexp_extract(m.common, '[^/]*$') = split_part(c.taxon, '<', 1) THEN m.common
              ELSE regexp_replace(m.common, '/[^/]*$', '') || '/'
                   || regexp_replace(c.taxon, '^(.*)<(.*)$', '\\2/\\1') END AS lineage
  FROM classes c LEFT JOIN common m USING (taxon))
SELECT taxon, common, regexp_replace(lineage, '^(.*?)//', '\\1/') AS lineage FROM rebuilt
"""
