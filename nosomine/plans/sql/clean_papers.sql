SELECT * FROM {{arrays_of cleaned_tokens}}
