"""Jobs that read raw workbooks, for one office or for many independent sites.

See `sources.folders.site_files` for the supported input folder layouts.
"""
