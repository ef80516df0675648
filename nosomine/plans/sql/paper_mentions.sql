SELECT * FROM {{mentions_in content_tokens}}
