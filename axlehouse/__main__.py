from axlehouse.cli import main

main()
