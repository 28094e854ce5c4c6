SELECT id, replace(replace(replace(replace(replace(extracted_text, '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), '"', '&quot;'), '''', '&#39;') AS escaped FROM doc_store
