-- The resources from which Silver is built.
SELECT * FROM unpacked_resources WHERE valid_resource AND is_kept
