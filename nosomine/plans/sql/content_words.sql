SELECT * FROM {{arrays_of content_tokens}}
