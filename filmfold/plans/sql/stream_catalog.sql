-- Once all rating lines have arrived, the streamed catalog is the one built in a batch.
-- uses: catalog_build
SELECT * FROM catalog_build
