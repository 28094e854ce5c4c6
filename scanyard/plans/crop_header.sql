SELECT doc_key, page_idx,
       struct_pack(
           width := image.width,
           height := CAST(greatest(0, image.height - 6) AS INTEGER),
           channels := image.channels,
           data := CASE WHEN image.height <= 6 THEN ''::BLOB
                        ELSE unhex(substr(hex(image.data), 2 * 6 * image.width * image.channels + 1)) END) AS image
FROM page_images
WHERE image IS NOT NULL AND image.width > 0 AND image.height > 0
