-- The catalog rows whose title contains 'night'.
-- uses: catalog_build
SELECT * FROM catalog_build WHERE contains(title, 'night')
