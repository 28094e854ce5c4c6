"""Fixed values of the intake service that results depend on."""

# Folder the scanners and fax gateway drop files into; only files directly in it are processed.
INBOX_ROOT = "/srv/fax/inbox/"

# Folder of scans kept with their full contents.
SCANS_ROOT = "/srv/fax/scans/"

# Folder processed files are archived under; a stored file_name is this root plus the basename.
ARCHIVE_ROOT = "C:\\PDF-Processing\\PDF_final\\"

# Keyword rule for document types: the first keyword contained in the lower-cased text wins.
TYPE_RULES = (("invoice", "Invoice"), ("receipt", "Receipt"), ("report", "Report"))
UNKNOWN_TYPE = "Unknown"
DOCUMENT_TYPES = ("Invoice", "Receipt", "Report", "Unknown")

# File formats by suffix and the recogniser layout mode used for each.
PDF_SUFFIXES = (".pdf",)
TIFF_SUFFIXES = (".tif", ".tiff")
LAYOUT_MODE = {"pdf": 3, "tiff": 6}

# Placeholder served when a requested document has no stored text.
NO_TEXT = "[No extracted text found.]"

# Display strings of the status dashboard.
NOT_AVAILABLE = "N/A"
UNCLASSIFIED = "Unclassified"
PROCESSED = "Processed"
DISPLAY_TIME_PATTERN = "yyyy-MM-dd HH:mm:ss"
PAGE_SIZES = (10, 25, 50, 100)
DEFAULT_PAGE_SIZE = 25

# The seven display columns of a status record, in dashboard order.
STATUS_COLUMNS = ("document_name", "date_received", "date_processed", "orientation_changed",
                  "marked_reprocessing", "document_category", "document_status")

# Watcher readiness: a file that has not settled this many seconds after its first poll times out.
SETTLE_TIMEOUT_S = 60

# Cleanup steps in the order they run, as named in the timing log.
CLEANUP_STEPS = ("orientation_correction", "basic", "noise_removal", "morphological_operations",
                 "line_removal")

# Rows of fax header band cropped before recognition at 400 dpi.
HEADER_ROWS = 60
