array_to_string(list_transform(string_split($1, chr(0)), lambda part: nfc_normalize(part)), chr(0))
