-- The disease mentions of the papers $1.
WITH kept AS {{content_of $1}}
SELECT * FROM {{mentions_in kept}}
