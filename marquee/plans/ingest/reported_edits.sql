-- Every mention of a title in the feed of daily edits.
SELECT media_type, item::BIGINT AS id, change_date
FROM @good_listing_pages, unnest(doc ->> '$.results[*].id') AS results(item)
WHERE feed = 'changes' AND change_date IS NOT NULL AND item IS NOT NULL
