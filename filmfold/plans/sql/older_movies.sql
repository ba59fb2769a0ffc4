-- The catalog movies that are not new releases.
-- uses: catalog_build
SELECT * FROM catalog_build WHERE year IS NULL OR year < 2022
