"""Column names shared across tables."""

NAME = "package_name"
VERSION = "package_version"
WEEK = "package_downloaded_week"
DOWNLOADED_AT = "package_downloaded_at"
UPLOADED_AT = "package_uploaded_at"
FIRST_UPLOADED_AT = "first_package_uploaded_at"
ORIGIN_WEEK = "first_distribution_week"
AGE = "weeks_since_first_distribution"

# Staged downloads: file and client metadata.
URL = "package_download_url_path"
COUNTRY = "package_download_country_code"
FILE = "package_download_file_details"
CLIENT = "package_download_details"

# Optional partition columns of the download log: the UTC date of each download, or the first day of its month.
DOWNLOAD_DATE = "download_date"
DOWNLOAD_MONTH = "download_month"
