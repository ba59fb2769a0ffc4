-- The movies from which ratings are predicted.
-- uses: catalog_build
SELECT * FROM catalog_build
