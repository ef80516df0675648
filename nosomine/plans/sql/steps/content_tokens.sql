SELECT * FROM {{content_of papers_conform}}
