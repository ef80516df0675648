SELECT * FROM {{cleaned_of papers_conform}}
