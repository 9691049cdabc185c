"""Jobs of (spark, source_dir): the layered build, single tables, reports and analyses, with reference SQL beside them."""
