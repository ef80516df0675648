SELECT * FROM {{entities_of content_tokens}}
