-- Going through the raw files changes nothing.
SELECT * FROM @ingest_discover
