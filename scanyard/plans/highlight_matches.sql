SELECT id, regexp_replace(replace(replace(replace(replace(replace(extracted_text, '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), '"', '&quot;'), '''', '&#39;'), '(?i)amp', '<span class="highlight">\0</span>', 'g') AS html
FROM doc_store
