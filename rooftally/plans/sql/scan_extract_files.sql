{{parsed_lines}}
